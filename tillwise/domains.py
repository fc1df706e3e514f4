"""Reference values and business constants shared across jobs."""

# Calendar labels, in display order.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SHORT_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
QUARTERS = (1, 2, 3, 4)

# Customer segments in order of increasing loyalty, and sales channels.
SEGMENTS = ("New", "Occasional", "Regular", "Loyal")
CHANNELS = ("Web Shop", "Promo Feed", "Newsletter", "Online Mall")

# Expected distributions of order attributes, as value -> share of orders.
SEGMENT_WEIGHTS = {"New": 0.30, "Occasional": 0.25, "Regular": 0.25, "Loyal": 0.20}
QUANTITY_WEIGHTS = {1: 0.7, 2: 0.2, 3: 0.1}
DISCOUNT_WEIGHTS = {0.0: 0.5, 0.05: 0.2, 0.10: 0.2, 0.20: 0.1}

# Sentinel value that disables a dashboard filter.
ALL = "All"

# Placeholder for sales with a missing city.
UNKNOWN_CITY = "Unknown"

# Default reporting year. Order days are offsets from January 1 of this year.
REPORT_YEAR = 2023
