"""Generate a small dataset dense in edge cases: ties, duplicates, nulls and malformed values.

All data, including the corrupted text, is synthetic. Values are sampled from small pools so that
key collisions are frequent and every tie-breaker is exercised.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from intakehouse import schemas
from intakehouse.jobs.landing import EXTRACT_ARCHIVE
from intakehouse.jobs.late_files import ARRIVAL_NOTIFICATIONS
from intakehouse.jobs.restores import EXPORT_ARCHIVE
from intakehouse.plans.feeds import FEEDS
from intakehouse.queries.inputs import get_table_path
from intakehouse.sources.tables import Table
from tests.support import create_arrow_table

STORED_AT = datetime(2023, 6, 30, 2, 3, 10, 120000)
# The first load is older than the stored tables; the third falls into a daylight saving gap.
LOAD_TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 9, 4, 1, 2, 3, 456),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2025, 1, 20, 23, 59, 59),
]
COURSE_CODES = [
    "AB-CD1",
    "AB-CD2",
    "XY-LAW10",
    "XY-MED1",
    "ab-cd1",
    "",
    "AB-CD3\n",
    "É-1",
]
NAMES = [
    "Ana",
    "Anna",
    "ana",
    "Bo",
    "Zoë",
    "Zoë",
    "😀",
    "ｚ",
    'A,"B"\nC',
    "#x\\",
    "\tBo",
]
QUALIFICATION_TYPES = [
    "Bachelor",
    "Diploma",
    "Certificate IV",
    "Certificate III",
    "Year 12",
    "year 12",
    "Other",
]
STATUSES = ["Offered", "Offered", "Not Offered", "NULL", "offered"]
RESPONSES = ["Accepted", "Accepted", "Declined", "Pending", "accepted"]
APPLICANT_IDS = [*range(1, 14), -3, 2**40]

BAD_INTEGERS = ["", " ", "1.0", "1e1", "\t1", "x", "１", "1\n", "9" * 20, "+", "NULL"]
BAD_DECIMALS = ["NaN", "1e1", "999.995", "1.2.3", ".", "5,5", "\t5"]
BAD_DATES = [
    "2024",
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    "05/01/2024",
    "2024-01-05T00:00",
]

OTHER_TABLES = {
    "events": dict(
        event_id="bigint", ts="timestamp_ntz", user_id="bigint", event_type="string"
    ),
    "customer": dict(c_custkey="bigint"),
    "part": dict(p_partkey="bigint"),
    "orders": dict(
        o_orderkey="bigint", o_custkey="bigint", o_orderdate="timestamp_ntz"
    ),
    "lineitem": dict(
        l_orderkey="bigint",
        l_partkey="bigint",
        l_linenumber="int",
        l_returnflag="string",
        l_linestatus="string",
    ),
}


def write_folder(folder: Path, seed: int = 0, empty: bool = False) -> str:
    """Write all generated tables as Parquet files, with no rows if ``empty`` is set."""
    for table, rows in _DataGenerator(seed).tables().items():
        columns = {
            name: data_type
            for name, data_type in table.columns.items()
            if name != "action"
        }
        arrow_table = create_arrow_table(
            columns, [] if empty else [dict(zip(columns, row)) for row in rows]
        )
        pq.write_table(arrow_table, get_table_path(str(folder), table))
    return str(folder)


class _DataGenerator(random.Random):
    def tables(self) -> dict[Table, list]:
        tables = {feed.log: self.log(feed.entity) for feed in FEEDS}
        tables[EXTRACT_ARCHIVE] = list(self.extracts())
        return tables | self.stored() | self.others() | self.announcements_and_exports()

    def maybe(self, values, missing=0.1):
        return None if self.random() < missing else self.choice(values)

    def text(self, values, invalid_values=()):
        """Generate a raw source field that is occasionally null, padded or malformed."""
        value = self.maybe(
            invalid_values if invalid_values and self.random() < 0.04 else values,
            missing=0.05,
        )
        return (
            value if value is None else self.choice(["{}", "{}", " {}  "]).format(value)
        )

    def days(self, start_date: date, count: int, step: int) -> list[date]:
        return [start_date + timedelta(days=step * index) for index in range(count)]

    def applicant_id(self):
        return self.text([*APPLICANT_IDS, *range(14, 19), "007", "+7"], BAD_INTEGERS)

    def fields(self, entity: str) -> list:
        text = self.text
        dates = self.days(date(2023, 1, 31), 6, 29)
        scores = [
            "70",
            "70.005",
            "85.3",
            ".5",
            "60.",
            "-0.001",
            "NIL",
            "n/a",
            "Null",
            "",
        ]
        if entity == "applicants":
            person = ["Ana", "Bo", "2001-02-03", "A@x.test", "0412", "nw", "0800"]
            if self.random() < 0.5:
                changed_index = self.randrange(len(person))
                pools = (
                    (["0001-01-01", ""], BAD_DATES) if changed_index == 2 else (NAMES,)
                )
                person[changed_index] = text(*pools)
            return [
                self.applicant_id(),
                *person,
                text(dates, BAD_DATES),
                text(dates, BAD_DATES),
            ]
        if entity == "courses":
            modes = ["full-time", "PART TIME", "o'clock_2nd", "été/block", ""]
            return [
                *(
                    text([*COURSE_CODES, "NEW-AA1"]),
                    text(NAMES),
                    text(["AB", "XY", ""]),
                    text(NAMES),
                ),
                *(text(["North", ""]), text(modes), text([3, "04", ""], BAD_INTEGERS)),
                *(
                    text(scores[:6], BAD_DECIMALS),
                    text("YyNn?"),
                    text(["1", "0", "01"]),
                ),
            ]
        applicant_id = self.applicant_id() if self.random() < 0.8 else text([404, 405])
        if entity == "qualifications":
            return [
                *(
                    text([*(f"Q{n}" for n in range(40)), "", "q1"]),
                    applicant_id,
                    text(QUALIFICATION_TYPES),
                    text(NAMES),
                ),
                *(text([2019, 2020], BAD_INTEGERS), text(scores, BAD_DECIMALS)),
                *(text(scores, BAD_DECIMALS), text("YyNn?")),
            ]
        return [
            *(text([f"P{n}" for n in range(0, 300, 7)]), applicant_id),
            text([*COURSE_CODES, "NEW-AA1", "NO-NO1"]),
            *(
                text([1, 2, 3], BAD_INTEGERS),
                text([2023, 2024], BAD_INTEGERS),
                text(STATUSES),
            ),
            *(
                text([*dates, "null"], BAD_DATES),
                text([*RESPONSES, "NULL"]),
                text(dates, BAD_DATES),
            ),
        ]

    def log(self, entity: str) -> list:
        num_rows = {
            "applicants": 120,
            "courses": 25,
            "qualifications": 90,
            "preferences": 300,
        }[entity]
        files = ["a.csv", "b.csv"]
        rows = [
            [*self.fields(entity), self.choice(LOAD_TIMESTAMPS), self.maybe(files)]
            for _ in range(num_rows)
        ]
        return rows + self.choices(rows, k=num_rows // 5)

    def record(self, entity: str) -> str:
        def format_csv_field(value):
            if value is None:
                return ""
            omit_quotes = (
                value and not set(value) & set(',"\r\n') and self.random() < 0.8
            )
            return value if omit_quotes else '"' + value.replace('"', '""') + '"'

        return ",".join(map(format_csv_field, self.fields(entity)))

    def extracts(self):
        malformed_templates = [
            "{},extra",
            "short",
            '{}"',
            '"{}',
            "{}\r",
            "",
            "{0}\n{0}",
        ]
        for load_index, load_ts in enumerate(LOAD_TIMESTAMPS[1:4]):
            yield "invoices", f"invoices_{load_index}.csv", load_ts, 1, "id"
            for feed in FEEDS:
                num_records = {"preferences": 60, "qualifications": 30}.get(
                    feed.entity, 9
                )
                well_formed = [self.record(feed.entity) for _ in range(num_records)]
                files = {
                    "sound": well_formed + well_formed[:1],
                    "header_only": [],
                    "broken": [
                        well_formed[0],
                        self.choice(malformed_templates).format(well_formed[1]),
                    ],
                }
                for scenario, records in files.items():
                    file_name = f"{feed.entity}_{scenario}_{load_index}.csv"
                    for record_no, text in enumerate(
                        ['any "header', *records], start=1
                    ):
                        yield feed.entity, file_name, load_ts, record_no, text
        # A file that has already been ingested into the applicant log.
        yield "applicants", "a.csv", LOAD_TIMESTAMPS[1], 2, self.record("applicants")

    def stored(self) -> dict[Table, list]:
        maybe = self.maybe
        choice = self.choice
        dates = self.days(date(2022, 10, 31), 12, 15)
        scores = [
            Decimal(score)
            for score in ("-5.00", "0.00", "59.99", "60.00", "70.00", "85.30")
        ]
        flags = [True, True, False]
        applicant_ids = APPLICANT_IDS[3:]

        def make_applicant_version(surrogate_key):
            emails = [f"{n}@x.test" for n in range(60)]
            contacts = [maybe([*emails, ""]), maybe(["000", "", "01"], 0.7)]
            person = [
                maybe(NAMES[:7]),
                "Bo",
                date(2001, 2, 3),
                *contacts,
                maybe("NS"),
                "0800",
            ]
            if self.random() < 0.2:
                person = [
                    "Ana",
                    "Bo",
                    date(2001, 2, 3),
                    "a@x.test",
                    "0412",
                    "NW",
                    "0800",
                ]
            validity = [choice(dates), maybe(dates, 0.4), self.random() < 0.45]
            return [
                surrogate_key,
                choice(applicant_ids),
                *person,
                maybe(dates),
                *validity,
                STORED_AT,
            ]

        def make_course(surrogate_key, code):
            attributes = [
                maybe(NAMES),
                maybe(["AB", "XY", ""]),
                maybe(NAMES),
                "",
                "Full-Time",
                3,
            ]
            return [
                surrogate_key,
                code,
                *attributes,
                maybe(scores),
                maybe(flags),
                maybe(flags),
                STORED_AT,
            ]

        def make_qualification(index):
            attributes = [
                maybe(QUALIFICATION_TYPES),
                maybe(NAMES),
                maybe([2019, 2020]),
                maybe(scores),
            ]
            ids = [2**33 + 3 * index, f"Q{index + 25}", choice(applicant_ids)]
            return [*ids, *attributes, maybe(scores, 0.4), maybe(flags), STORED_AT]

        def make_preference(index):
            course_index = self.randrange(len(COURSE_CODES))
            course_sk = 5 * (course_index if self.random() < 0.9 else course_index + 1)
            ids = [
                f"P{index}",
                choice(APPLICANT_IDS),
                self.randrange(45),
                COURSE_CODES[course_index],
                course_sk,
            ]
            outcome = [maybe(STATUSES), maybe(dates), maybe(RESPONSES), maybe(dates)]
            return [
                *ids,
                maybe([1, 2, 3]),
                maybe([2020, 2022, 2023]),
                *outcome,
                STORED_AT,
            ]

        def make_rejected_row():
            *values, _ = self.fields("qualifications")
            verified = maybe(["true", "false", "Y"])
            return [
                *values,
                verified,
                "orphan_applicant_id",
                choice(LOAD_TIMESTAMPS[:2]),
                maybe(["a.csv"]),
            ]

        rejected_rows = [make_rejected_row() for _ in range(25)]
        return {
            schemas.DIM_APPLICANT: [make_applicant_version(key) for key in range(40)],
            schemas.DIM_COURSE: [
                make_course(5 * index, code)
                for index, code in enumerate(COURSE_CODES[:-1])
            ],
            schemas.DIM_QUALIFICATION: [
                make_qualification(index) for index in range(30)
            ],
            schemas.FACT_PREFERENCE: [make_preference(index) for index in range(160)],
            schemas.REJECT_QUALIFICATIONS: rejected_rows + rejected_rows[:3],
        }

    def others(self) -> dict[Table, list]:
        maybe, ids = self.maybe, range(6)
        timestamps = [
            datetime(2024, 1, day, hour) for day in range(1, 8) for hour in (0, 23)
        ]
        rows_by_table = {
            "events": [
                [n % 9, maybe(timestamps), maybe(ids), maybe("abc", 0.3)]
                for n in range(150)
            ],
            "customer": [[n] for n in range(4)],
            "part": [[n] for n in range(4)],
            "orders": [[n, maybe(ids), maybe(timestamps)] for n in range(2, 12)],
            "lineitem": [
                [n % 6, maybe(ids), maybe(ids), maybe("RA"), maybe("FO")]
                for n in range(40)
            ],
        }
        return {
            Table("source", name, OTHER_TABLES[name]): rows_by_table[name]
            for name in rows_by_table
        }

    def announcements_and_exports(self) -> dict[Table, list]:
        return {
            ARRIVAL_NOTIFICATIONS: [
                ("a.csv", LOAD_TIMESTAMPS[4]),
                ("a.csv", LOAD_TIMESTAMPS[2]),
                ("unknown.csv", LOAD_TIMESTAMPS[0]),
            ],
            EXPORT_ARCHIVE: [
                ("dim_course.csv", date(2021, 1, 1), "dim_course", 1, "not a header")
            ],
        }
