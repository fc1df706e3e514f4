"""Default license templates for `licenses.scan_licenses`."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for the license ``label``, with the key phrases that must match verbatim.

    If ``key_phrases`` is empty, the whole text is used as the only key phrase.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common licenses.
BASE_NAME_TEMPLATES = (
    LicenseTemplate("mit name", "mit", "MIT License"),
    LicenseTemplate("apache name", "apache", "Apache License"),
    LicenseTemplate("gpl name", "gpl", "General Public License"),
)

# Additional license names, followed by the standard opening text of public license notices.
TEMPLATES = (
    *BASE_NAME_TEMPLATES,
    LicenseTemplate("agpl name", "agpl", "Affero General Public License"),
    LicenseTemplate("lgpl name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License"),
    LicenseTemplate("epl name", "epl", "Eclipse Public License"),
    LicenseTemplate("bsd name", "bsd", "BSD License"),
    LicenseTemplate("cc-by name", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0 name", "cc0", "CC0 1.0"),
    LicenseTemplate(
        "reservation of rights", "all-rights-reserved", "All rights reserved"
    ),
    LicenseTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache notice",
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license version 2.0",),
    ),
    LicenseTemplate(
        "gpl-2 notice",
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3 notice",
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3 short notice",
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("gnu general public license version 3",),
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("permission to use", "without fee is hereby granted"),
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
