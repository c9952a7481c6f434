"""Small input tables with hot keys, nulls, duplicates and 64-bit line numbers.

All names, titles and malformed files are synthetic test data.
"""

import csv
import datetime as dt
import io
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlattice.schemas import PUBLICATION_FIELDS, TABLE_SCHEMAS

STEMS = ("velo", "marti", "sono", "kepra", "dulo", "fexi")
DRUG_NAMES = [stem + suffix for suffix in ("zumab", "pitan", "dolex") for stem in STEMS]
EDGE_CASE_DRUG_NAMES = [
    "QZ",
    "zumab",
    "ÉTOLINE",
    "KB.7",
    "ANO|UNO",
    "ORLA (TOPICAL)",
    "ORLA (DEPOT",
    "PADOL ",
]
EDGE_CASE_WORDS = [
    "kb-7",
    "orla topical",
    "velozumub",
    "tarozumab",
    "exsonopitan",
    'a,"b"\nc',
    "so\\xc3nodolex",
]
JOURNALS = [
    "Acta",
    "ACTA.",
    " Acta\t",
    "Ärzte Blatt",
    "Care \\xe2\\x29",
    " NA ",
    "Zeta",
    "eta",
    "𝔸 Rev",
]
PRODUCT_TYPES = ["MEUBLE", "DECO", "deco", "", None]
MISSING_VALUES = [None, "", "NA", "nan"]
EDGE_CASE_DATES = [
    "31/02/2019",
    "Spring 2019",
    "4/5/19",
    "0000-01-01",
    "0019-03-04",
    "10/10/1582",
    "31 Dec 9999",
    "x2019-01-01",
    "2019-13-01 2019-01-01",
]
DATE_FORMATS = [
    "%d/%m/%Y",
    "%m/%d/%Y",
    "%Y-%m-%dT10:00",
    "%d %B %Y",
    "on %b %d, %Y",
    "%Y%m%d",
]


def write_tables(output_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseTableGenerator(random.Random):
    def tables(self):
        names = (
            [name.upper() for name in DRUG_NAMES]
            + EDGE_CASE_DRUG_NAMES
            + [DRUG_NAMES[1], None, "NA"]
        )
        drugs = [(f"{'ABC'[n % 3]}0{n % 2}X{n}", name) for n, name in enumerate(names)]
        drugs += [
            ("007", "DULO"),
            (None, "FEXI"),
            ("NA", "FEXI"),
            ("B01X7", "KEPRA"),
            ("Z", "none"),
        ]
        drug_updates = [
            ("A00X0", "Velozumab"),
            ("B01X1", None),
            ("007", "x"),
            ("007", "MARTI"),
            ("N", "a,"),
        ]
        articles = self.publications(400)
        return {
            "drugs": self.numbered(drugs),
            "drug_updates": self.numbered([*drug_updates, (None, "VELO")]),
            "pubmed": self.numbered([(*row, self.moment()) for row in articles]),
            "clinical_trials": self.numbered(
                [(*row, self.moment()) for row in self.publications(90) + articles[:30]]
            ),
            "pubmed_files": self.numbered(
                [("key", *file, self.moment()) for file in self.files()]
            ),
            "pubmed_revisions": self.revisions(),
            "transaction_lines": self.lines(),
            "product_nomenclature": [
                (self.mostly(self.hot(range(320))), self.choice(PRODUCT_TYPES))
                for _ in range(400)
            ],
        }

    def hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, value, replacements=(None,)):
        return self.choice(replacements) if self.random() < 0.08 else value

    def day(self):
        return dt.date(2018, 1, 1) + dt.timedelta(
            self.hot(range(400, 1000, 7)) - self.choice([0, 365])
        )

    def moment(self):
        return dt.datetime.combine(self.day(), dt.time(self.choice([0, 23])))

    def numbered(self, records):
        line_numbers = sorted(self.sample(range(-(2**61), 2**62), len(records)))
        return self.sample(
            [(n, *row) for n, row in zip(line_numbers, records)], len(records)
        )

    def publication(self):
        words = [
            self.hot(DRUG_NAMES),
            *self.sample(
                DRUG_NAMES + EDGE_CASE_DRUG_NAMES + EDGE_CASE_WORDS, self.randrange(3)
            ),
        ]
        title = (
            self.choice(["", "\u2003", "Use of "])
            + " ".join(words)
            + self.choice(["", " \n"])
        )
        return (
            self.mostly(self.hot(["007", " 7", *map(str, range(250))]), MISSING_VALUES),
            self.mostly(
                self.choice([title, title.upper()]),
                [*MISSING_VALUES, " ", "\\xc3 ", "?!"],
            ),
            self.mostly(
                self.day().strftime(self.choice(DATE_FORMATS)),
                MISSING_VALUES + EDGE_CASE_DATES,
            ),
            self.mostly(
                self.hot(JOURNALS + [f"J{n}" for n in range(30)]), MISSING_VALUES
            ),
        )

    def publications(self, n):
        duplicate = (None, "Copied martipitan and sonodolex", "3/4/2019", "Zeta")
        all_drugs_row = (
            "1",
            "filler " * 3000 + " ".join(DRUG_NAMES + EDGE_CASE_DRUG_NAMES),
            "20190101",
            "Acta",
        )
        return [all_drugs_row] + [
            duplicate if i % 3 == 0 else self.publication() for i in range(n)
        ]

    def files(self):
        for n in range(24):
            records = [
                dict(zip(PUBLICATION_FIELDS, self.publication())) for _ in range(n % 7)
            ]
            if n % 2:
                extra_fields = {
                    "meta": {"issue": {"volume": n}, "open": True},
                    "Title": "x",
                    "k": [1, "é"],
                }
                yield "JSON", json.dumps(
                    [{**record, **extra_fields} for record in records]
                ).encode()
            else:
                buffer = io.StringIO()
                header = self.sample([*PUBLICATION_FIELDS, "origin"], 4)
                writer = csv.DictWriter(buffer, header, extrasaction="ignore")
                writer.writeheader()
                writer.writerows(records)
                yield "csv", f"\ufeff{buffer.getvalue()}\t".encode()
        yield from [
            ("csv", None),
            ("csv", b""),
            ("csv", b"\xff"),
            ("xml", b"<a/>"),
            (None, b"[]"),
        ]
        yield from [
            ("csv", b'id\n"1'),
            ("csv", b"id\n1,2"),
            ("json", b"[{},]"),
            ("json", b"[1]"),
        ]

    def revisions(self):
        operations = ["upsert"] * 6 + ["delete", "delete", "Delete", None]
        duplicate_content = self.publication()[1:]
        changes = []
        for _ in range(150):
            article_id, *content = self.publication()
            content = self.choice([content, duplicate_content])
            changes.append(
                (self.choice(operations), article_id, *content, self.moment())
            )
        rows = self.numbered(changes)
        return rows + rows[:20]

    def lines(self):
        lines = []
        for basket_size in [700, *(self.randint(1, 5) for _ in range(500))]:
            day = self.day()
            client_id = self.hot(range(2**40, 2**40 + 60))
            received_at = self.moment()
            for _ in range(basket_size):
                product_id = self.hot(range(340 if basket_size > 5 else 25))
                price = Decimal(self.randint(-200, 9999)) / 100
                quantity = self.randint(-1, 6)
                lines.append(
                    (
                        *map(
                            self.mostly, (day, client_id, product_id, price, quantity)
                        ),
                        received_at,
                    )
                )
        return lines + lines[-50:]
