"""Edge-case rows to append to sample exports. All values are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import EXPORTS, month, write_export
from tillcast.sources.schemas import (
    CUSTOMERS,
    DELIVERY_LINES,
    DRIVER_PLANS,
    ORDER_ITEMS,
    ORDERS,
)

FIRST_POSITION = 5_000_000_000

DATE_VALUES = [
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-03-10 02:30:00",
        "2024-11-03T01:30:00",
        "\u00a02022-07-04\t",
        "1709251199999",
    ),
    *(
        "2024-01-01 24:00:00",
        "2024-1-1",
        "2024-01-01 10:00",
        "2024-01-01 10:00:00Z",
        "170925119999",
        "",
        None,
    ),
]
COUNT_VALUES = [
    "1",
    "2.00",
    " +3 ",
    "-2",
    "0",
    "20",
    "21",
    "2.5",
    "1e2",
    "two",
    "9223372036854775808",
    "",
    None,
]
AMOUNT_VALUES = [
    0.0,
    -0.0,
    0.125,
    19.9999,
    -50.0,
    99.9,
    99.9,
    1234.5,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
CHANNEL_VALUES = [
    *(
        "Store",
        "online",
        " ONLINE\u2003",
        "['Store', ' Online ']",
        '["Store,online"]',
        "Store, online",
        "['online'",
    ),
    *("[]", " ", "['a', \"it's\", 12]", "not online", "['Store',]", "ALL", None),
]
LOCATION_VALUES = [
    "מרכז",
    "['חיפה']",
    "['מרכז', 'דרום']",
    " דרום\u00a0",
    "[1000]",
    "[ 1000 , '' ]",
    "[]",
    "",
    "😀",
    "～",
    None,
]
LIST_VALUES = [
    "[7, 8, 7]",
    "['7', ' 8']",
    "8,, 9 ,404",
    "[7, 8",
    "[]",
    "['']",
    str(list(range(3000))),
    None,
]
SUMMARY_VALUES = ["b, a,b,,A", " , ", "", "a\u00a0, a", "one", None, None]
DESCRIPTION_VALUES = [
    "red t-SHIRT Blue XL, cotton",
    "cream 1.5l",
    "shoe 42.5",
    "écharpe\u00a0LONGUE 50×70",
    ", blue",
    "",
    None,
]

# Stores with degenerate monthly series, mapped to (month indices, revenue as a function of the month index).
STORE_SERIES = {
    "constant": (range(36), lambda index: 100.0),
    "straight": (range(40), lambda index: 100.0 + 10 * index),
    "summer only": (
        [12 * year + offset for year in range(16) for offset in (6, 7)],
        lambda index: index % 7 * 9.5,
    ),
    "ends at zero": (range(32), lambda index: index * 37 % 11 * 20.0 * (index < 31)),
    "no amounts": (range(19), lambda index: None),
    "one month": ([3], lambda index: 5.0),
}

CSV_DELIVERY_FILES = {
    "odd_a.csv": [
        None,
        "",
        'quantity,"order_id",items_qty,line_amount,channel,store_id,order_date,order_id',
        '9,"N""1",2, 10.5 ,"Store, ""x""",[77],2019-05-05,ignored',
        '9,N2,NA,"1,200.5","NULL",None,2019-05-06',
        "9,N2,1,1e3,['Online']",
        '9,N3,1,5,"Store',
        "9,N4,1,5,a,b,c,d,",
        ",,,",
        " ",
    ],
    "odd_header_only.csv": ["order_id"],
    "odd_no_header.csv": [None, ""],
}


def write_with_edge_cases(sample_dir: Path, output_dir: Path) -> None:
    """Copy the exports in ``sample_dir`` to ``output_dir`` and append the edge-case rows."""
    edge_cases = _generate_edge_case_records(random.Random(7))
    for export in EXPORTS:
        write_export(
            output_dir,
            export,
            pq.read_table(sample_dir / f"{export.name}.parquet").to_pylist(),
        )
        numbered_records = [
            {**record, "row_no": FIRST_POSITION + 3 * i}
            for i, record in enumerate(edge_cases.get(export.name, []))
        ]
        write_export(output_dir, export, numbered_records, part=1)


def _generate_edge_case_records(rng: random.Random) -> dict[str, list[dict]]:
    def sample_records(count: int, **column_values: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(count)
        ]

    order_ids = [*(f"X{i}" for i in range(400)), "x1", "X1 ", "", *[None] * 20]
    orders = sample_records(
        600,
        order_id=order_ids,
        order_date=DATE_VALUES,
        line_amount=AMOUNT_VALUES,
        total_items_net=COUNT_VALUES,
        channel=CHANNEL_VALUES,
        store_id=LOCATION_VALUES,
        region=LOCATION_VALUES,
        is_online=[" Yes\u00a0", "T", "1.0", "2", "", None],
        items_id_list=LIST_VALUES,
        top_category=SUMMARY_VALUES,
        top_region=SUMMARY_VALUES,
        top_location=SUMMARY_VALUES,
        top_department=["Women", "women", "a.b`c", None],
        department_men_amount=AMOUNT_VALUES,
    )
    orders += [
        {
            "order_id": f"{store}-{index}",
            "order_date": str(month(index, first_year=2010)),
            "line_amount": revenue(index),
            "total_items_net": "1",
            "channel": "Kiosk",
            "store_id": store,
            "region": "Quiet",
        }
        for store, (months, revenue) in STORE_SERIES.items()
        for index in months
    ]
    items = sample_records(
        900,
        item_id=["7", "8", " 8", "9", "", "2999", None],
        order_id=order_ids[:25] + [None],
        order_date=DATE_VALUES[:3] + [None],
        sku=["S1", "S2", "s1", "", None],
        category=["B", "a", "B, a", "", "😀", "～", None, None, None],
        subcategory=["mixed", "Mixed", None],
        channel=["Online", "ONLINE", " online", None],
        store_id=["1000", "", None],
        region=LOCATION_VALUES,
        line_amount=AMOUNT_VALUES,
    )
    items += sample_records(
        60,
        item_id=["9", "10"],
        order_id=order_ids,
        sku=["bare", None],
        subcategory=DESCRIPTION_VALUES,
    )
    plan = {
        "store_id": "straight",
        "plan_month": datetime.date(2013, 6, 1),
        "num_orders": 2.0,
        "avg_order_value": 9.0,
    }
    return {
        ORDERS.name: orders,
        ORDER_ITEMS.name: items + items[:40],
        CUSTOMERS.name: sample_records(
            40,
            customer_id=["c", "C", "", None],
            spend_in_6m=AMOUNT_VALUES,
            num_returns=[1, None],
        ),
        DELIVERY_LINES.name: [
            {"file_name": name, "line_text": line}
            for name, lines in CSV_DELIVERY_FILES.items()
            for line in lines
        ],
        DRIVER_PLANS.name: [
            plan,
            plan,
            {**plan, "plan_month": datetime.date(2013, 7, 1), "num_orders": math.nan},
        ],
    }
