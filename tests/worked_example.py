"""Ten synthetic raw rows whose expected results were all calculated by hand."""

from tillwise.schema import FIELDS

LINES = [
    "T1,2023-01-01,C1,Soap,Beauty,1,100000,0.0,100000,North,New,Email",
    "T2,2023-01-02,C2,Shirt,Fashion,1,200000,0.0,200000,,Regular,Organic",
    "T2,2023-01-03,C2,Shirt,Fashion,3,300000,0.0,900000,North,Regular,Organic",
    "T3,2023-03-31,C3,Soap,Beauty,1,50000,0.0,-50000,,Loyal,Email",
    "T3,2023-04-01,C3,Soap,Beauty,3,100000,0.0,300000,South,Loyal,Email",
    "T4,2023-05-05,C4,Lamp,Electronics,1,400000,0.0,,South,New,Organic",
    "T5,2023-06-06,C5,Soap,Beauty,1,100000,0.0,0,North,Occasional,Email",
    "T6,2023-10-01,C6,Lamp,Electronics,1,400000,0.0,400000,,Loyal,Marketplace",
    "T6,2023-10-01,C6,Lamp,Electronics,1,400000,0.0,400000,,Loyal,Marketplace",
    "T7,2023-12-31,C7,Screen,Electronics,1,9000000,0.0,9000000,South,New,Organic",
]

# Two additional rows, deliberately malformed so that they are rejected.
MALFORMED_LINES = [
    "T8,2023-02-30,C8,Soap,Beauty,1,100000,0.0,100000,North,New,Email",
    "T9,2023-02-03,C9,Soap,Beauty,200,100000,0.0,-100000,North,New,Email",
]


def to_raw_rows(lines: list[str]) -> list[dict]:
    """Convert CSV lines to raw table rows, returned in reverse order."""
    rows = [
        {"row_seq": i}
        | {name: value or None for name, value in zip(FIELDS, line.split(","))}
        for i, line in enumerate(lines)
    ]
    return rows[::-1]
