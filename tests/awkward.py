"""A small synthetic source database covering the edge cases that its key constraints allow.

Keys are skewed: one order, product, customer, store and manager each account for about a third of
the related rows. Timestamps tie, amounts reach the limits of their types, hierarchies contain
cycles, and any optional value may be null.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_folder

TEXTS = [
    "",
    " ",
    "Łódź",
    " łódź ",
    "ŁÓDŹ",
    "a\tb",
    "n/a",
    "x ",
    'q"u,o\\',
    "two\nlines",
    "🚲",
]
DATE_TEXTS = [
    *(
        "2024-02-29",
        "2023-02-29",
        "29.02.2024",
        " 01.01.0001 ",
        "0000-01-01",
        "31.12.9999",
    ),
    *(
        "1582-10-10",
        "2024-1-5",
        "2024-01-05\n",
        "٢٠٢٤-01-05",
        "05/01/2024",
        "2024-13-01",
    ),
]
NUMBER_TEXTS = [
    *(
        "1",
        "2",
        " 3 ",
        "007",
        "-4",
        "+5",
        "999999999",
        "1000000000",
        "1,5",
        "1.25",
        "1.255",
    ),
    *("9999999999.99", "two", "", "6\n", "\t7", "-0", ".5", "５"),
]
PAYLOADS = [
    '{"till":"T01"}',
    ' {"till":"T02","shipment":{"carrier":"Zed","parcels":2},"more":[1]} ',
    '{"till":7,"shipment":{"carrier":"Zed","parcels":2.0}}',
    '{"till":"","shipment":{"carrier":null,"parcels":"2"}}',
    '{"till":"T03","shipment":"none"}',
    '{"shipment":{"carrier":["Zed"],"parcels":2147483648}}',
    '{"shipment":{"parcels":-2147483648}}',
    *("{}", "[]", "7", "null", "", '{"till":"T0', '{"till":"T01"} and more', "{}{}"),
]
DAYS = [date(2020, 12, 30), date(2021, 1, 3), date(2021, 1, 31), date(2023, 2, 28)] + [
    start + timedelta(offset)
    for start in (
        date(2023, 3, 1),
        date(2023, 12, 30),
        date(2024, 2, 27),
        date(2024, 6, 30),
    )
    + (date(2024, 9, 28), date(2024, 10, 14), date(2024, 11, 30), date(2024, 12, 30))
    for offset in range(4)
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def one(self, values):
        return self.maybe(self.choice(values))

    def hot(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def link(self, ids):
        return self.maybe(
            self.hot(ids) if self.random() < 0.9 else self.choice([-1, 77777, 88888])
        )

    def moment(self) -> datetime:
        offset = self.choice([0, 0, 1, 3_600_000_000, 3_600_000_001, 86_399_999_999])
        return datetime.fromordinal(self.choice(DAYS).toordinal()) + timedelta(
            microseconds=offset
        )

    def decimal(self, *values):
        return self.maybe(Decimal(self.choice(values)))

    def texts(self, count):
        return [self.one(TEXTS) for _ in range(count)]

    def with_copies(self, rows):
        rows_with_duplicates = [
            *rows,
            *self.choices(rows, k=len(rows) // 8),
            *[rows[0]] * 10,
        ]
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def write_edge_case_source(output_dir: Path, seed: int = 1) -> str:
    """Write the retail and wholesale tables to a directory."""
    rng = _RandomDataGenerator(seed)
    tables = {**_generate_retail_tables(rng), **_generate_wholesale_tables(rng)}
    return write_tables(output_dir, tables | _generate_later_extract(rng, tables))


def write_empty_source(output_dir: Path) -> str:
    """Write the retail and wholesale tables with no rows."""
    tables = {
        **_generate_retail_tables(_RandomDataGenerator(0)),
        **_generate_wholesale_tables(_RandomDataGenerator(0)),
    }
    return write_tables(
        output_dir,
        dict.fromkeys(
            tables | _generate_later_extract(_RandomDataGenerator(0), tables), []
        ),
    )


def write_tables(output_dir: Path, tables) -> str:
    """Write tables using the sample schemas. Each row is a full tuple or a dict of some columns."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{data_folder('sf0.001')}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_retail_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    brand_ids = range(1, 7)
    category_ids = range(1, 9)
    store_ids = range(1, 6)
    staff_ids = rng.sample(range(1, 200), 60)
    product_ids = [*range(1, 40), -5, 2**40]
    customer_ids = [*range(1, 70), -(2**62), 2**62]
    all_customer_ids = [*customer_ids, *range(900, 912)]
    order_ids = [3_000_000_000 + i * 9001 for i in range(400)]
    statuses = [1, 2, 3, 4, 4, 4, 0, 9]

    def assign_managers():
        chain = dict(zip(staff_ids[1:20], staff_ids))
        cycles = {
            staff_ids[20]: staff_ids[20],
            **dict(zip(staff_ids[21:28], [*staff_ids[22:28], staff_ids[21]])),
        }
        return {
            **{staff_id: rng.link(staff_ids) for staff_id in staff_ids},
            **chain,
            **cycles,
            staff_ids[0]: None,
        }

    def generate_price():
        return rng.decimal("0", "-3.10", "0.01", "0.01", "10", "10", "19.99", "1234.55")

    def generate_contact():
        number = rng.randrange(60)
        phone = rng.one([f"(000) 55-{number:02}", f"00055{number:02}", "12-34", "n/a"])
        return phone, rng.one(
            [f" U{rng.randrange(50)}@x.example", f"u{number}@X.example", "n/a"]
        )

    def generate_order_line(order_id):
        quantity = rng.one([1, 1, 1, 2, 3, 0, -1])
        discount = rng.decimal("0", "0", "0.05", "0.25", "1", "1.5", "-0.1")
        return (
            order_id,
            rng.randrange(3),
            rng.link(product_ids),
            quantity,
            generate_price(),
            discount,
            None,
        )

    boundary_line = (
        order_ids[5],
        1,
        2,
        2**31 - 1,
        Decimal("99999999.99"),
        Decimal("-99.99"),
        "é" * 9000,
    )
    return {
        "brands": [(brand_id, *rng.texts(1)) for brand_id in brand_ids],
        "categories": [
            (category_id, *rng.texts(1), rng.link(category_ids))
            for category_id in category_ids
        ],
        "stores": [(store_id, *rng.texts(7)) for store_id in store_ids],
        "staff": [
            (
                staff_id,
                *rng.texts(3),
                rng.one([True, True, False]),
                rng.link(store_ids),
                manager_id,
                generate_price(),
            )
            for staff_id, manager_id in assign_managers().items()
        ],
        "products": [
            (
                product_id,
                *rng.texts(1),
                rng.link(brand_ids),
                rng.link(category_ids),
                rng.one([2021, 2022]),
            )
            + (generate_price(), rng.one([0.0, -0.0, 1.5, float("nan")]))
            + (rng.maybe(";".join(rng.choices(TEXTS, k=3))), *rng.texts(1))
            for product_id in product_ids
        ],
        "shop_customers": [
            (customer_id, *rng.texts(2), *generate_contact(), *rng.texts(4))
            for customer_id in customer_ids
        ],
        "customer_updates": rng.with_copies(
            [
                (
                    update_id,
                    rng.hot(all_customer_ids),
                    rng.choice("IUUUDd"),
                    rng.moment(),
                    rng.moment(),
                )
                + (*rng.texts(1), rng.one(["Ax", "ax"]), rng.one(["QA", "QB"]))
                for update_id in range(300)
            ]
        ),
        "shop_orders": [
            (
                order_id,
                rng.link(all_customer_ids),
                rng.link(store_ids),
                rng.link(staff_ids),
                rng.one(statuses),
            )
            + (*rng.texts(2), rng.one(DAYS), rng.one(DAYS), rng.one(DAYS))
            + (rng.decimal("0", "0.01", "4.99", "-7.01", "99999999.99"), rng.moment())
            for order_id in order_ids
        ],
        "order_items": rng.with_copies(
            [
                *(
                    generate_order_line(rng.link(order_ids[:360]) or 5)
                    for _ in range(1200)
                ),
                boundary_line,
            ]
        ),
        "stock_counts": rng.with_copies(
            [
                (count_id, rng.hot(store_ids), rng.link(product_ids) or 1)
                + (rng.moment(), rng.one([-1, 0, 9]))
                for count_id in range(250)
            ]
        ),
        "order_feed": rng.with_copies(
            [
                (
                    message_id,
                    rng.link(order_ids[::4]),
                    rng.link(store_ids),
                    rng.one([1, 1, *statuses]),
                )
                + (generate_price(), rng.moment(), rng.moment(), rng.one(PAYLOADS))
                for message_id in range(500)
            ]
        ),
        "return_slips": rng.with_copies(
            [
                (
                    slip_id,
                    rng.link(order_ids),
                    rng.link(product_ids),
                    rng.one(DATE_TEXTS),
                )
                + (rng.one(NUMBER_TEXTS), rng.one(NUMBER_TEXTS), *rng.texts(1))
                for slip_id in range(200)
            ]
        ),
    }


def _generate_later_extract(rng: _RandomDataGenerator, tables) -> dict[str, list]:
    def mutate_rows(rows):
        """Yield a 90% sample of the rows, some with one value replaced by that of another row."""
        for row in rng.sample(rows, len(rows) * 9 // 10):
            column_index = rng.randrange(1, len(row))
            source_row = rng.choice(rows) if rng.random() < 0.3 else row
            yield *row[:column_index], source_row[column_index], *row[
                column_index + 1 :
            ]

    def generate_snapshot(name):
        new_rows = [(key, *rng.choice(tables[name])[1:]) for key in (-1, 77777, 99999)]
        return [*mutate_rows(tables[name]), *new_rows]

    return {
        "products_later": generate_snapshot("products"),
        "shop_orders_later": generate_snapshot("shop_orders"),
        "order_items_revised": [
            *mutate_rows([item for item in tables["order_items"] if item[0] % 7 == 0])
        ],
    }


def _generate_wholesale_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    region_ids = range(3)
    nation_ids = range(6)
    customer_ids = range(20)
    order_ids = range(60)
    prices = [
        1.005,
        2.675,
        -0.125,
        10.0,
        1e10,
        9999999999.994,
        float("nan"),
        float("inf"),
    ]
    return {
        "region": [
            (region_id, rng.choice(["Unknown", "East"])) for region_id in region_ids
        ],
        "nation": [
            (nation_id, "nation", rng.link(region_ids)) for nation_id in nation_ids
        ],
        "customer": [
            (customer_id, "customer", rng.link(nation_ids), 0.0, "segment")
            for customer_id in customer_ids
        ],
        "orders": [
            (order_id, rng.link(customer_ids), "O", 0.0, rng.maybe(rng.moment()), "low")
            for order_id in order_ids
        ],
        "lineitem": [
            (rng.link(order_ids) or 0, 1, 1, 1, 1.0, rng.one(prices))
            + (
                rng.one([0.0, 0.045, 0.1, 100.0, float("nan")]),
                0.0,
                "N",
                "O",
                rng.moment(),
            )
            for _ in range(300)
        ],
    }
