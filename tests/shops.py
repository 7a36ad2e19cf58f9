"""Synthetic input tables for the tests, including intentionally corrupt rows."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfmatch.sources.tables import CATALOG_COLUMNS, CORE_FEATURES

HUGE_ID = 2**62 + 1
NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)

_ID, _TIME = pa.int64(), pa.timestamp("us", "UTC")
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
_RATING = {"user_id": _ID, "item_id": _ID, "rating": pa.float64()}
COLUMNS = {
    "catalog_csv": {"record_no": _ID, "csv_text": pa.string()},
    "products": {"row_no": _ID}
    | {name: _ARROW_TYPES[dtype] for name, dtype in CATALOG_COLUMNS.items()},
    "item_vectors": {
        "item_id": _ID,
        "features": pa.list_(
            pa.struct({"feature": pa.string(), "feature_value": pa.float64()})
        ),
    },
    "vector_lines": {"line_no": _ID, "json_text": pa.string()},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
    "shoppers": {"user_id": _ID, "joined_at": _TIME},
    "ratings": _RATING,
    "rating_events": {
        "event_id": _ID,
        **_RATING,
        "rated_at": _TIME,
        "received_at": _TIME,
    },
    "rec_requests": {"request_id": _ID, **_RATING, "requested_at": _TIME},
    "similar_requests": {"request_id": _ID, "item_id": _ID, "requested_at": _TIME},
}


def table(name, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[name], row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))


def write(data_dir, *datasets):
    """Write all input tables as Parquet and return the directory. Each dataset maps table names to rows."""
    data_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            table(name, [row for dataset in datasets for row in dataset.get(name, [])]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def feature_entries(*pairs, **values):
    return [
        {"feature": name, "feature_value": value}
        for name, value in [*pairs, *values.items()]
    ]


def make_product(**overrides):
    return (
        dict.fromkeys(CATALOG_COLUMNS, "plain")
        | {"model_year": 2020, "price": 9.5}
        | overrides
    )


def csv_record(attributes):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(attributes.values())
    return buffer.getvalue().removesuffix("\r\n")


def toy_rows(n_items=300, n_users=60):
    """Generate a dataset where only price and fabric affect ratings, and occasion correlates with article type."""
    rng = random.Random(7)
    vectors = {}
    for item in range(1, n_items + 1):
        vectors[item] = {
            name: float(rng.randrange(60))
            for name in CORE_FEATURES
            if rng.random() > 0.02
        }
        if item % 6 == 0:
            vectors[item] = vectors[item - 1] | {
                "brand": vectors[item - 1].get("brand", 0) + rng.randrange(3)
            }
    user_weights = {
        user: (rng.gauss(0, 0.4), rng.gauss(1, 1), rng.gauss(0, 1))
        for user in range(1, n_users + 1)
    }

    def sample_rating(user):
        item, (bias, price_weight, fabric_weight) = (
            rng.randint(1, n_items),
            user_weights[user],
        )
        price, fabric = (
            (vectors[item].get(name, 30) - 30) / 25 for name in ("price", "fabric")
        )
        raw_rating = (
            3 + bias + price_weight * price + fabric_weight * fabric + rng.gauss(0, 0.3)
        )
        return user, item, float(min(5, max(1, round(raw_rating))))

    products = []
    for row_no in range(n_items):
        type_id = rng.randrange(8)
        occasion = f"occasion {type_id % 4 if rng.random() < 0.9 else rng.randrange(4)}"
        labels = {
            "product_name": f"name {row_no}",
            "brand": f"brand {row_no % 37}",
            "article_type": f"type {type_id}",
        }
        products.append(
            make_product(
                **labels,
                occasion=occasion if row_no % 10 else None,
                price=rng.randrange(5, 90),
            )
        )
    return {
        "item_vectors": [
            (item, feature_entries(**values)) for item, values in vectors.items()
        ],
        "vector_lines": [
            (item, json.dumps(values | {"ItemID": item}))
            for item, values in vectors.items()
        ],
        "products": [{"row_no": row_no} | row for row_no, row in enumerate(products)],
        "catalog_csv": [
            (record_no, csv_record(row)) for record_no, row in enumerate(products)
        ],
        "shoppers": [(user, None) for user in user_weights],
        "ratings": [
            sample_rating(user)
            for user in user_weights
            for _ in range(1500 if user == 1 else 60)
        ],
        "rating_events": [
            (event_id, *sample_rating(rng.randint(1, n_users)), NOON, NOON)
            for event_id in range(900)
        ],
    }


def edge_case_rows():
    """Return valid edge-case rows and malformed rows, with ids that no other table uses."""
    vectors = {
        900_001: feature_entries(brand=0.1, price=0.1, fabric=0.1),
        900_002: feature_entries(brand=0.0, price=-0.0),
        900_003: feature_entries(price=0.0, brand=0.0),
        900_004: feature_entries(brand=-3.0, price=3.0, article_type=-0.0),
        900_005: feature_entries(brand=-6.0, price=6.0, article_type=0.0),
        900_006: feature_entries(
            ("", 1.0),
            ('a"b\\', 2.0),
            ("~", 7.0),
            ("😀", 3.0),
            ("Ｒ", 5.0),
            ("it's.`x`", 6.0),
        ),
        900_007: feature_entries(ItemID=4.0, brand=9.0),
        900_008: feature_entries(alone_a=1.0, alone_b=5.0),
        900_009: [None],
        900_010: feature_entries(("brand", 1.0), ("brand", 1.0)),
        900_011: feature_entries(("", 1.0), (None, 1.0)),
        900_012: feature_entries(brand=-math.inf, price=1.0),
        900_013: feature_entries(brand=None, price=math.nan),
        -5: feature_entries(brand=10.0, price=20.0, fabric=30.0),
        HUGE_ID: feature_entries(fabric=30.0, brand=10.0, price=20.0),
        HUGE_ID + 1: feature_entries(brand=11.0, price=21.0, fabric=31.0),
    }
    duplicate_vectors = {
        910_000
        + i: feature_entries(brand=120.0, price=3.0, gender=1.0, article_type=4.0)
        for i in range(140)
    }
    json_lines = [
        f'{{"ItemID": "{HUGE_ID}", "brand": 1e1, "price": 20, "fabric": 30.0}}',
        f'{{"ItemID": {HUGE_ID + 2},\n "gr\\u00f6\\u00dfe": 2, "brand": -0.5, "itemid": 3}}',
        '{"ItemID": -5, "brand": 1, "price": 2}',
        '{"ItemID": -5, "brand": "1"}',
        '{"ItemID": 900001, "brand": 1} trailing',
        '{"ItemID": 900001, "brand": NaN}',
        '{"ItemID": 9223372036854775808, "brand": 1}',
        "   ",
    ]
    products = [
        make_product(product_name='say "hi", \\ twice', brand=" ", colour="😀"),
        make_product(product_name="two\nlines", brand="na", colour="Ｒ", price=-0.0),
        make_product(brand="Z", price=0.0, model_year=-1),
        make_product(price=math.nan),
        dict.fromkeys(CATALOG_COLUMNS),
    ]
    csv_records = [
        *map(csv_record, products),
        csv_record(make_product(model_year=" 2021 ", price=" 1e1 ")),
        csv_record(make_product(model_year=2**31)),
        csv_record(make_product(price="1e999")),
        csv_record(make_product()).removesuffix("plain") + '"never closed',
    ]
    ratings = [
        (800_001, 900_001, 5.0),
        (800_002, 900_008, 2.5),
        (800_003, 900_010, 4.0),
        (HUGE_ID, HUGE_ID, 1.5),
        (HUGE_ID, 900_006, 3.0),
        (HUGE_ID + 1, HUGE_ID, math.inf),
        *[(800_004, 910_000, 5.0)] * 200,
        *((800_005, item, 4.0) for item in list(duplicate_vectors)[:100]),
    ]
    day = timedelta(days=1)
    events = [
        (HUGE_ID, HUGE_ID, 2.25, NOON - day, NOON),
        (HUGE_ID, HUGE_ID, 4.75, NOON - day, NOON + timedelta(microseconds=1)),
        (HUGE_ID, 900_004, 3.5, datetime(1969, 12, 31, 23, tzinfo=UTC), NOON),
        (HUGE_ID, 900_005, 1.25, None, NOON),
        (800_009, HUGE_ID + 2, 5.0, None, NOON),
        (None, None, None, None, NOON),
    ]
    requests = [
        (800_001, 900_002, 3.0),
        (800_005, 910_139, 5.0),
        (800_009, -5, 1.0),
        (HUGE_ID, 900_013, 2.0),
    ]
    return {
        "item_vectors": list((vectors | duplicate_vectors).items()),
        "vector_lines": list(enumerate(json_lines, 10**9)),
        "products": [
            {"row_no": row_no} | row for row_no, row in enumerate(products, -2 * 10**9)
        ],
        "catalog_csv": list(enumerate(csv_records, 10**10)),
        "embeddings": list(
            enumerate(
                [None, [], [0.0], [1.0, None], [math.nan], [2.0], [1.0, -2.0]], 10**9
            )
        ),
        "shoppers": [
            (user, None) for user in (800_001, 800_002, 800_003, HUGE_ID, HUGE_ID + 1)
        ],
        "ratings": ratings,
        "rating_events": [
            (event_id, *event) for event_id, event in enumerate(events, HUGE_ID)
        ]
        * 2,
        "rec_requests": [
            (request_id, *request, NOON)
            for request_id, request in enumerate(requests, 10**9)
        ],
        "similar_requests": [
            (request_id, item, NOON)
            for request_id, item in enumerate([*vectors, 910_139], 10**9)
        ],
    }
