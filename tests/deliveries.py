"""Two deliveries of CSV extracts, small enough to verify by hand, and the expected mart rows.

All people, contact details and data errors are synthetic.
"""

import os
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple


class Delivery(NamedTuple):
    """A batch of CSV files with a shared load timestamp, mapping file names to data records."""

    load_ts: datetime
    files: dict[str, list[str]]

    def write_to(self, folder: Path) -> str:
        folder.mkdir(exist_ok=True)
        mtime = self.load_ts.replace(tzinfo=UTC).timestamp()
        for name, records in self.files.items():
            (folder / name).write_text(
                "\n".join(["any,header", *records, ""]), encoding="utf-8"
            )
            os.utime(folder / name, (mtime, mtime))
        return str(folder)


FIRST_DELIVERY = Delivery(
    datetime(2024, 3, 10, 2, 30),
    {
        "applicants.csv": [
            "1,Ana,Reyl,2005-01-02,ANA@x.test,0411,nw,0800,2024-01-01,2024-01-01",
            '2,Bo,"Quill, Jr.",2004-03-04,bo@x.test,,NW,0801,2024-01-01,2024-02-01',
            "3,Cy,Marn,2003-05-06,cy@x.test,0433,SE,0802,2024-01-01,2024-02-01",
        ],
        "courses.csv": [
            'AB-LAW1,"Law\nand ""Order""",AB,Abbey,North,full-time,4,80,Y,1',
            "AB-ART2,Art,AB,Abbey,North,PART-TIME,3,,n,0",
        ],
        "qualifications.csv": [
            "Q1,1,Year 12,Hill School,2022,NULL,75.305,Y",
            "Q2,1,Diploma,Hill College,2023,6.1,N/A,N",
            "Q3,04,Year 12,Hill School,2023,nil,70,y",
        ],
        "preferences.csv": [
            "P1,1,AB-ART2,2,2024,Offered,2024-02-01,Accepted,2024-02-02",
            "P10,1,AB-LAW1,1,2024,Offered,2024-02-01,Accepted,2024-02-03",
            "P9,1, AB-LAW1 ,1,2024,Offered,2024-02-01,Declined,2024-02-03",
            "P2,2,AB-LAW1,1,2024,NULL,NULL,NULL,NULL",
            "P3,4,AB-ART2,1,2024,Offered,2024-02-01,Accepted,2024-02-02",
        ],
    },
)

# Applicant 1 is unchanged, 2 changes address (duplicated), 3 is a late-arriving update, 4 is new
# and 5 has a malformed date.
SECOND_DELIVERY = Delivery(
    datetime(2024, 4, 1),
    {
        "applicants update+[2].csv": [
            "1,Ana,Reyl,2005-01-02,ana@x.test,0411,NW,0800,2024-01-01,2024-03-01",
            '2,Bo,"Quill, Jr.",2004-03-04,bo@x.test,,SE,0901,2024-01-01,2024-03-15',
            '2,Bo,"Quill, Jr.",2004-03-04,bo@x.test,,SE,0901,2024-01-01,2024-03-15',
            "3,Cy,Older,2003-05-06,cy@x.test,0433,SE,0802,2024-01-01,2024-01-15",
            "4,Di,,2005-07-08,di@x.test,0444,NW,0803,2024-03-20,2024-03-20",
            "5,Ed,Voss,31/12/2004,ed@x.test,0455,NW,0804,2024-03-20,2024-03-20",
        ],
        "courses_short.csv": [
            "AB-MED3,Medicine,AB,Abbey,North,full-time,6,99,Y,1",
            "AB-VET4,Vet",
        ],
        "invoices.csv": ["1"],
    },
)

FINAL_MART = [
    (
        1,
        "Ana Reyl",
        "NW",
        "AB-LAW1",
        'Law\nand "Order"',
        "Abbey",
        "Diploma",
        Decimal("75.31"),
    ),
    (2, "Bo Quill, Jr.", "SE", None, None, None, None, None),
    (3, "Cy Marn", "SE", None, None, None, None, None),
    (4, None, "NW", "AB-ART2", "Art", "Abbey", "Year 12", Decimal("70.00")),
]
