"""Generate small source tables that cover the edge cases the data model allows.

All data is synthetic, including the malformed dates, numbers and CSV records. Values come from
small pools, so keys collide, dimension attributes change and revert, and validity ranges overlap.
"""

from datetime import date
from pathlib import Path
from random import Random

from martwright import model
from tests.builders import OPEN_END_DATE, day, write_source_tables

_EDGE_CASE_TEXT = (
    None,
    "",
    " ",
    "a\tb",
    "A  b",
    "a b",
    "Café",
    "Café",
    "～",
    "😀",
    'say "hi", twice',
    "two\nlines",
    '"\n"',
    "back\\slash",
    '8"',
    "cr\rlf\r\n",
)
_DATES = (
    "1/5/2026",
    "01/05/2026",
    " 12/31/2026 ",
    "2/29/2024",
    "1/1/2022",
    "1/31/2025",
)
_EDGE_CASE_DATES = (
    None,
    "",
    "2/29/2025",
    "13/1/2025",
    "1/5/26",
    "2026-01-05",
    "1/5/2026\n",
    "\t1/5/2026",
    "12/31/2021",
    "1/1/2027",
    "10/10/1582",
    "1/1/0001",
    "12/31/9999",
    "1/1/0000",
    "١/٥/٢٠٢٦",
)
_NUMBERS = ("1", "2.5", "-1.5", " 3. ", ".2", "+1.25E3", "0")
_EDGE_CASE_NUMBERS = (
    None,
    "",
    "-0.0",
    "1e999",
    "NaN",
    "Infinity",
    "1.5d",
    "0x10",
    "1,5",
    "2\n",
    ".",
    "1e",
)
_DAYS = (
    date(2021, 6, 1),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 31),
    date(2025, 12, 31),
    date(2026, 1, 5),
    date(2026, 12, 15),
    date(2027, 3, 1),
)
_DATE_KEYS = (20260105, 20261231, 20240229, 20220101, 20250131, 20250105, 20240106)
_EDGE_CASE_DATE_KEYS = (20250229, 20211231, 20270101, 0, -20260105, 20260105 + 2**32)
_FILE_NAMES = ("a.csv", "b 100%+ü.csv", "_x/y=z:*.csv", "")
_POOL_SIZES = dict(
    row_id=150, order_id=40, customer_id=25, product_id=25, postal_code=15
)


def write_edge_case_tables(folder: Path, seed: int) -> str:
    generator = _DataGenerator(seed)
    dimension_rows = {
        dimension: generator.versions(dimension) for dimension in model.DIMENSIONS
    }
    lookup_rows = [
        {
            "member_key": row[dim.key],
            "dimension": dim.name,
            "member_name": row[dim.label],
            **row,
        }
        for dim, rows in dimension_rows.items()
        if not dim.parent
        for row in rows
    ]
    return write_source_tables(
        folder,
        landing_sales=generator.lines(300),
        nightly_batches=[
            {"batch_date": day(generator.pick((14, 15, 16, 20, 21))), **row}
            for row in generator.lines(300)
        ],
        csv_records=generator.archive(),
        fact_sales=generator.facts(150),
        dim_lookup=lookup_rows,
        **{
            dimension.table: dimension_rows[dimension]
            for dimension in model.VERSIONED_DIMENSIONS
        },
    )


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.unused_keys = self.random.sample(
            [*range(1, 400), *range(2**33, 2**33 + 50)], 400
        )
        self.keys: dict[model.Dimension, list[int]] = {}

    def pick(self, values, edge_cases=(), edge_case_rate=0.1):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def text(self, column: str, index: int) -> str | None:
        """Return the value for ``index``, so most lookups match, or occasionally an edge case."""
        value = f"{column} {index % _POOL_SIZES.get(column, 5)}"
        return self.pick(
            [value],
            (*_EDGE_CASE_TEXT, f" {value} ", value.upper(), f"{column} 0"),
            0.06,
        )

    def key(self, dimension: model.Dimension, index: int) -> int:
        keys = self.keys[dimension]
        return self.pick([keys[index % len(keys)]], (*keys, max(keys) + 1, 0))

    def versions(self, dimension: model.Dimension) -> list[dict]:
        rows = []
        for index in range(70 if dimension.identifier else 11):
            is_current = self.random.random() < 0.5
            end_dates, edge_case_end_dates = (
                ([OPEN_END_DATE], _DAYS) if is_current else (_DAYS, [OPEN_END_DATE])
            )
            row = {
                dimension.key: self.unused_keys.pop(),
                "eff_start_date": self.pick(_DAYS),
                "eff_end_date": self.pick(end_dates, edge_case_end_dates),
                "is_current": is_current,
            }
            row |= {
                attribute: self.text(source_column, index)
                for attribute, source_column in dimension.attributes.items()
            }
            if dimension.parent:
                row[dimension.parent.key] = self.key(dimension.parent, index % 5)
            rows.append(row)
        self.keys[dimension] = [row[dimension.key] for row in rows]
        return rows

    def lines(self, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            index = self.random.randrange(10_000)
            row = {column: self.text(column, index) for column in model.EXPORT_COLUMNS}
            for column in ("order_date", "ship_date"):
                row[column] = self.pick(_DATES, _EDGE_CASE_DATES)
            for column in ("sales", "quantity", "discount", "profit"):
                row[column] = self.pick(_NUMBERS, _EDGE_CASE_NUMBERS, 0.05)
            rows.append(row)
        return rows + self.random.sample(rows, count // 10)

    def facts(self, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            index = self.random.randrange(10_000)
            row = {
                column: self.text(column, index) for column in ("row_id", "order_id")
            }
            row |= {
                dimension.key: self.key(dimension, index)
                for dimension in model.FACT_LOOKUPS
            }
            for column in ("order_date_key", "ship_date_key"):
                row[column] = self.pick(_DATE_KEYS, _EDGE_CASE_DATE_KEYS)
            for column in ("sales", "discount", "discount_amount", "revenue"):
                row[column] = self.pick((1.0, 2.5, -1.5, 1250.0, 0.0), (None, -0.0))
            row["profit"] = self.pick(
                (1.0, 2.5, -1.5), (None, None, float("nan"), float("inf"))
            )
            row["quantity"] = self.pick((1, 3, -2), [None])
            rows.append(row)
        return rows + self.random.sample(rows, count // 10)

    def archive(self) -> list[dict]:
        malformed_suffixes = {3: ",extra", 5: ',"never closed', 6: '"after" the quote'}
        rows = []
        for day_number in range(2, 9):
            for position, name in enumerate(_FILE_NAMES):
                lines = self.lines(self.pick([12], [0], 0.2))
                records = [
                    self.pick(['an "odd\nheader', "id,name"]),
                    *map(self.record, lines),
                ]
                if day_number in malformed_suffixes and position == day_number % len(
                    _FILE_NAMES
                ):
                    records.insert(
                        1,
                        "x," * (20 - (day_number == 5))
                        + malformed_suffixes[day_number],
                    )
                prefix = "" if day_number == 2 else day_number
                file_key = {
                    "drop_date": day(day_number),
                    "file_name": f"{prefix}{name}",
                }
                rows += [
                    {**file_key, "record_no": record_no, "record_text": text}
                    for record_no, text in enumerate(records, 1)
                ]
        return self.random.sample(rows, len(rows))

    def record(self, row: dict) -> str:
        def format_field(value: str) -> str:
            needs_quotes = value.startswith('"') or "," in value or "\n" in value
            quoted = '"' + value.replace('"', '""') + '"'
            return quoted if needs_quotes else self.pick([value], [quoted])

        return ",".join(format_field(value or "") for value in row.values())
