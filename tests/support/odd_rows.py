"""Synthetic edge-case rows appended to the sample tables in SQL comparison tests."""

from __future__ import annotations

from datetime import date, datetime
from itertools import count

from tests.support.marketplace import craftsman, customer, order, product

MIDNIGHT = datetime(2024, 12, 10)
JUST_AFTER_MIDNIGHT = datetime(2024, 12, 10, 0, 0, 0, 1)
# These IDs exceed all others and appear only in orders; a load must not assign them to new rows.
DANGLING_FOREIGN_KEYS = {
    "craftsman_id": 10**9,
    "product_id": 10**9,
    "customer_id": 10**9,
}


def edge_case_rows() -> dict[str, list[dict]]:
    ids = count(900_001)
    null_name_seller = craftsman(-5, name=None)
    base_seller = craftsman(next(ids), name="Twin")
    same_name_seller = craftsman(next(ids), MIDNIGHT, name="Twin")
    duplicate_seller = base_seller | {
        "craftsman_id": next(ids),
        "craftsman_address": None,
    }
    base_product, low_price_product, negative_price_product = (
        product(next(ids), price) for price in ("25.00", "0.05", "-25.00")
    )
    null_price_product = product(next(ids), None, type=None)
    max_price_product = product(next(ids), "9999999999999.99")
    special_chars_text = "a 'b'\n\"c\" \\" * 2000
    long_text_product = product(
        next(ids), "1.00", JUST_AFTER_MIDNIGHT, description=special_chars_text, type=""
    )
    repriced_products = [
        base_product | {"product_id": next(ids), "product_price": price}
        for price in (24, 25, 26)
    ]
    base_customer, invalid_status_customer, high_spend_customer, refund_customer = (
        customer(next(ids)) for _ in range(4)
    )
    blank_customer = customer(
        -7, MIDNIGHT, name="", email="", address=" ", birthday=date(1, 1, 1)
    )
    null_fields_customer = customer(
        next(ids), name=None, email=None, address=None, birthday=None
    )

    def make_order(
        *dimension_rows: dict, on: str = "2024-10-31", **order_kwargs
    ) -> dict:
        return order(next(ids), *dimension_rows, on=on, **order_kwargs)

    fact_rows = [
        make_order(null_name_seller, base_product, base_customer, days=1),
        make_order(
            same_name_seller,
            low_price_product,
            base_customer,
            on="2024-11-01",
            days=-2,
            status=None,
            stamp=MIDNIGHT,
        ),
        *(
            make_order(
                null_name_seller,
                base_product,
                invalid_status_customer,
                days=days,
                status="Done",
            )
            for days in (1, 2)
        ),
        *(
            make_order(
                seller, low_price_product, invalid_status_customer, status="done "
            )
            for seller in (base_seller, same_name_seller)
        ),
        make_order(base_seller, max_price_product, high_spend_customer),
        *(
            make_order(
                base_seller,
                max_price_product,
                high_spend_customer,
                on="2024-09-01",
                status="created",
            )
            for _ in range(2)
        ),
        make_order(
            base_seller,
            null_price_product,
            high_spend_customer,
            on="2024-02-29",
            days=0,
            status="delivery",
            stamp=JUST_AFTER_MIDNIGHT,
        ),
        make_order(duplicate_seller, negative_price_product, refund_customer, days=400),
        make_order(
            base_seller, long_text_product, blank_customer, status="in progress"
        ),
        *(
            make_order(base_seller, version, null_fields_customer)
            for version in repriced_products
        ),
        make_order(DANGLING_FOREIGN_KEYS),
        *(
            make_order(base_seller, base_product, base_customer, {column: dangling_id})
            for column, dangling_id in DANGLING_FOREIGN_KEYS.items()
        ),
    ]

    # These names look alike or sort differently in UTF-16; they must be compared and sorted as UTF-8 bytes.
    names = ("Zoë", "Zoë", "zoë", "Zoë ", "￮", "\U0001f9f6", "")
    unicode_customers = [
        customer(next(ids), name=name, email="zoe@mail.example") for name in names
    ]
    new_address_customer = base_customer | {"customer_address": "New Place"}
    null_address_customer = invalid_status_customer | {"customer_address": None}
    order_states = [
        (None, "created"),
        (None, "delivery"),
        (None, "returned"),
        (None, None),
        (3, "zzz"),
    ]
    duplicate_order = make_order(
        base_seller,
        low_price_product,
        refund_customer,
        on="2024-12-30",
        status="in progress",
    )
    wide_rows = [
        *(
            make_order(base_seller, base_product, customer_row)
            for customer_row in unicode_customers
        ),
        make_order(
            base_seller, long_text_product, new_address_customer, on="2024-12-31"
        ),
        make_order(base_seller, base_product, base_customer, on="2024-12-30"),
        make_order(base_seller, null_price_product, null_address_customer),
        make_order(null_name_seller, product(next(ids)), null_fields_customer),
        *(
            make_order(
                base_seller,
                max_price_product,
                high_spend_customer,
                on="2024-09-01",
                days=d,
                status=s,
            )
            for d, s in order_states
        ),
        *(
            order(
                77,
                base_seller,
                negative_price_product,
                refund_customer,
                on="2024-03-01",
                status=s,
            )
            for _, s in order_states[:2]
        ),
        *[duplicate_order] * 3,
    ]
    join_input_rows = [
        make_order(base_seller, base_product, base_customer),
        make_order(base_seller, base_product, base_customer, DANGLING_FOREIGN_KEYS),
        duplicate_order,
    ]
    join_input_rows += [
        make_order(base_seller, base_product, base_customer, {column: dangling_id})
        for column, dangling_id in DANGLING_FOREIGN_KEYS.items()
    ]
    return {
        "d_craftsman": [
            null_name_seller,
            base_seller,
            same_name_seller,
            duplicate_seller,
        ],
        "d_product": [
            base_product,
            low_price_product,
            negative_price_product,
            null_price_product,
            max_price_product,
            long_text_product,
            *repriced_products,
        ],
        "d_customer": [
            base_customer,
            invalid_status_customer,
            high_spend_customer,
            refund_customer,
            blank_customer,
            null_fields_customer,
        ],
        "f_order": fact_rows,
        "src1_orders_wide": wide_rows,
        "src2_masters_products": [
            base_product | base_seller,
            base_product | base_seller,
            base_product | base_seller | {"product_type": None},
        ],
        "src2_orders_customers": join_input_rows * 2,
        "src3_orders": join_input_rows,
        "src3_craftsmen": [base_seller, base_seller],
        "src3_customers": [
            base_customer,
            base_customer,
            new_address_customer,
            refund_customer,
        ],
        "ext_products_orders": join_input_rows,
        "ext_customers": [
            base_customer,
            new_address_customer,
            new_address_customer,
            blank_customer,
            null_fields_customer,
            *unicode_customers,
        ],
    }
