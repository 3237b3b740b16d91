"""Tests for fuzzy record linkage. All personal data and misspellings are synthetic."""

import random
from datetime import date

import pyarrow.parquet as pq

from tallyloom.identity.linkage import customer_fuzzy_linkage
from tests.support.marketplace import customer, write_tables
from tests.support.running import values


def test_links_include_match_evidence(spark, tmp_path):
    known = customer(1, name="Zoë Larkspur")
    new_contact = {
        "customer_email": "other@mail.example",
        "customer_address": "Elsewhere",
    }
    placeholder = customer(2, name="Sam Reed", birthday=date(1900, 1, 1), email="")
    duplicates = [
        known | {"customer_id": -n, "customer_address": None} for n in range(1, 200)
    ]
    changes = {
        1: {"customer_name": " ZOE  LARKSPUR"},
        2: {"customer_name": "Zoë Married"},
        3: {"customer_name": "Zoë Lakrspur", "customer_email": None},
        4: {"customer_name": "Zoë Larkspr"} | new_contact,
        5: {"customer_birthday": date(1999, 9, 9)} | new_contact,
        6: placeholder | {"customer_address": "Elsewhere"},
        7: dict.fromkeys(known),
    }
    external = [
        known | change | {"customer_id": customer_id}
        for customer_id, change in changes.items()
    ]
    data_dir = write_tables(
        tmp_path,
        d_customer=[known, placeholder, *duplicates],
        ext_customers=external * 2,
    )

    links = customer_fuzzy_linkage(spark, data_dir).drop("score")

    assert values(links) == [
        (1, 1, "email,name,birthday,address", "match"),
        (2, 1, "email,birthday,address", "match"),
        (3, 1, "birthday,address,similar_name", "match"),
        (4, -199, "birthday,similar_name", "review"),
        (5, None, None, "new"),
        (6, None, None, "new"),
        (7, None, None, "new"),
    ]


def test_selects_most_similar_name_among_accounts_sharing_email_or_birthday(
    spark, tmp_path
):
    shared_email = {"email": "home@mail.example"}
    shared_birthday = {"birthday": date(1970, 5, 5)}
    known = [
        customer(1, name="Boris Holt", **shared_email),
        customer(2, name="Annabel Smith", **shared_email),
        customer(3, name="Mira Vloke", **shared_birthday),
        customer(4, name="Mira Volker", **shared_birthday),
        *(customer(-n, name=f"Lodger {n**5}", **shared_email) for n in range(1, 300)),
    ]
    external = [
        customer(11, name="Annabel Smitj", birthday=None, **shared_email),
        customer(12, name="Anabel Smyth", **shared_email),
        customer(13, name="Mira Volke", **shared_birthday),
    ]
    data_dir = write_tables(tmp_path, d_customer=known, ext_customers=external)

    links = customer_fuzzy_linkage(spark, data_dir).drop("evidence")

    assert values(links) == [
        (11, 2, 0.627, "match"),
        (12, 2, 0.604, "match"),
        (13, 4, 0.473, "review"),
    ]


def test_links_noisy_records_but_not_unrelated_customers(spark, sample_dir, tmp_path):
    customers = (
        pq.read_table(f"{sample_dir}/d_customer.parquet").drop_null().to_pandas()
    )
    customers = customers.drop_duplicates("customer_birthday", keep=False).to_dict(
        "records"
    )
    known, unrelated = customers[::2], customers[1::2]
    rng = random.Random(4)

    def add_noise(record):
        name = record["customer_name"]
        pos = rng.randrange(1, len(name) - 1)
        misspelled_name = (
            name[:pos] + rng.choice(["", "q", "q" + name[pos]]) + name[pos + 1 :]
        )
        null_columns = rng.sample(
            ["customer_email", "customer_address"], rng.randint(1, 2)
        )
        return record | {"customer_name": misspelled_name} | dict.fromkeys(null_columns)

    external = [*map(add_noise, known), *unrelated]
    data_dir = write_tables(tmp_path, d_customer=known, ext_customers=external)

    links = {row[0]: row[1] for row in values(customer_fuzzy_linkage(spark, data_dir))}

    assert sum(
        links[c["customer_id"]] == c["customer_id"] for c in known
    ) >= 0.99 * len(known)
    assert sum(links[c["customer_id"]] is not None for c in unrelated) <= 0.01 * len(
        unrelated
    )
