"""Generate synthetic tables from small value pools to produce frequent ties, nulls and hot keys.

Only primary keys are guaranteed to be unique. Dates fall on reporting period boundaries, and
amounts exercise rounding edge cases.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa

from tests.shops import arrow_schema, write_shop

DOC_IDS = range(199_900, 200_800)
PRODUCT_IDS = range(1, 121)
PARTNER_IDS = range(1, 81)
ORDER_NUMBERS = range(199_960, 200_160)
ORDER_REFS = [f"ref-{number}" for number in range(260)]
SMALL_CODES = range(0, 6)
VERSIONS = ["2014-01-01", "2016-06-01 12:00:00"]

DAYS = """
    2016-01-01 2016-03-15 2016-03-16 2016-12-15 2016-12-16 2016-12-31 2017-01-01
    2017-03-31 2017-04-01 2017-06-18 2017-06-19 2017-09-16 2017-09-17 2017-11-05
    2017-11-06 2017-11-15 2017-11-16 2017-12-08 2017-12-09 2017-12-13 2017-12-14
    2017-12-15 2017-12-16 2017-12-22 2017-12-23 2017-12-30 2017-12-31 2018-01-01
""".split()
TIMESTAMPS = [f"{day} {time}" for day in DAYS for time in ("00:00:00", "23:59:59.500")]
AMOUNTS = [0, 0, 0.01, 0.25, 0.5, 1.5, 10, 33.35, 55.5, 100, 111, 5000, -2.5]
QUANTITIES = [0, 0, 0.005, 0.3333, 0.5, 1, 1, 2, 3, 7, 12.345, 40, -1]
OPS = [500, 501, 502, 502, 503, 515, 505, 505, 505, 550, 550, 550, 100] * 2
OPS += [
    50,
    57,
    58,
    111,
    113,
    120,
    150,
    250,
    351,
    504,
    506,
    507,
    508,
    510,
    556,
    562,
    600,
    604,
    803,
]
CATEGORIES = [100000, 199999, 200000, 499999, 500000, 510000, 599999, 600000]
ACCOUNTS = [4, 5, 6, 7, 8, 11, 16, 27, 30]
TERMS = [4, 33, 33, 49, 80]
NAMES = [
    "Ana Conceição",
    "ANA CONCEIÇÃO  ",
    "Ana Conceicao",
    "Bia",
    "bia ",
    "Caio",
    "",
    "  ",
]
NAMES += [f"Pessoa {number}" for number in range(40)]
PLACES = [
    "Vila Sã",
    "VILA SÃ ",
    "Vila Sa",
    "",
    "Um nome bem comprido demais",
    "UM NOME BEM COMPRID",
    "Rua 1",
    "Rua 2",
]
TAX_IDS = [
    "123.432-1",
    "1234321",
    "01234321",
    "1234321 ",
    "",
    " ",
    "n/a",
    *map(str, range(900, 960)),
]
PHONES = ["(11)912345678", "(11)32345678 ", "1", "", "11 91234-5678"]
PHONE_NUMBERS = ["0800-1", "0800-2 ", "web"]

VALUE_POOLS = {
    "doc_id": range(199_890, 200_800),
    "source_doc_id": range(199_700, 200_800),
    "order_number": ORDER_NUMBERS,
    "order_ref": ORDER_REFS,
    "product_id": range(1, 125),
    "kit_id": range(1, 125),
    "component_id": range(1, 125),
    "parent_id": [1, 2, 3, 60, 124, None],
    "partner_id": range(1, 85),
    "author_id": [1, 2, 3, 84],
    "subscription_id": range(3000),
    "op": OPS,
    "terms": TERMS,
    "op_version": VERSIONS,
    "terms_version": VERSIONS,
    "seller_code": [0, 1, 2, 3, 4, 9, 22],
    "mode_code": [1, 10, 11],
    "category_code": CATEGORIES,
    "account_code": ACCOUNTS,
    "instrument_code": [1, 2, 3, 7],
    "center_code": [1, 2, -30100, 20100],
    "nature_code": [1, 220301],
    "direction": [1, -1, 0],
    "stock_sign": [1, -1, -1, 0],
    "einvoice_env": [1, 1, 2],
    "settling_company": [1, 1, 2],
    "access_level": [3, 3, 1],
    "reshipment_no": [None, None, None, 1, 2],
    "cancelled_at": [None, None, None, TIMESTAMPS[0]],
    "ended_at": [None, TIMESTAMPS[0]],
    "settled_at": TIMESTAMPS + [None] * 30,
    "is_free": [None, None, True, False],
    "is_active": [True, True, True, False],
    "payment_status": ["E", "e ", "E", "P", "X", None],
    "status": [
        "L",
        "l ",
        "W",
        "w",
        "B",
        "planned",
        "R",
        "Rodada ",
        "G",
        "Cancelled",
        "",
    ],
    "einvoice_status": ["A", "a  ", "R", ""],
    "unit": ["UN", "un ", "KT", "kt", "CX"],
    "usage": ["R", "r ", "R", "D", "C", "S"],
    "listed": ["S", "sim ", "N", "não", "?"],
    "code": [*"PPEEIIIVTFDCRN", "i ", "p"],
    "kind": [
        "COST",
        "COST",
        "PRICE",
        "PRICE",
        "COUNT",
        "IMAGE",
        "CROSS_SELL",
        "LISTING",
        "cost",
    ],
    "method": ["RECURRING", "slip ", "CASH"],
    "campaign_type": ["VENDA", "venda", "merchan ", "PAR_ARTIST"],
    "pis_group": ["isento ", "TRIB"],
    "cofins_group": ["ISENTO", "TRIB"],
    "royalty_type": ["01", "01 percent", "02", "03", " 01"],
    "cancel_reason": ["Pedido\nSEM o pagamento", "sem pagamento do pedido", "outro"],
    "bank_reference": ["0077", "7 7", "1"],
    "email": ["A@shop.example ", "None@shop.example", "", "b@shop.example"],
    "complement": ["Curso ", "CROCHÊ", "croche", ""],
    "house_number": ["0", "0 ", "00", "12 ", ""],
    "postcode": ["1", "2 ", "3", "4", "5", "6", ""],
    "name": NAMES,
    "tax_id": TAX_IDS,
    "phone": PHONES,
    "phone2": PHONES,
    "phone_number": PHONE_NUMBERS,
    "source": PHONE_NUMBERS,
    "city": PLACES,
    "district": PLACES,
    "street": PLACES,
}

CODE_LIST_POOLS = {
    "OPERATION": {"code": OPS, "tag": ["E", "b ", "R", "N"]},
    "TERMS": {
        "code": TERMS,
        "name": ["boleto 30 ", "Deposito"] * 2
        + ["Card Visa/Amex", "CARD MASTER/DINERS "],
    },
    "SELLER": {
        "code": [0, 1, 2, 3, 4, 22],
        "name": NAMES[:5],
        "code_group": ["comercial ", "ATIVO"],
    },
    "CATEGORY": {"code": CATEGORIES, "parent_code": [*CATEGORIES, -1]},
    "CENTER": {"code": VALUE_POOLS["center_code"], "parent_code": [1, -1]},
    "NATURE": {"code": VALUE_POOLS["nature_code"]},
    "ACCOUNT": {"code": ACCOUNTS},
    "CITY": {"name": PLACES},
    "DISTRICT": {"name": PLACES},
    "STREET": {"name": PLACES},
    "POSTCODE": {"name": VALUE_POOLS["postcode"]},
    "STORE": {
        "code": range(12),
        "tag": ["AB", "ab ", "", "ÇÃ", "ABC"],
        "code_group": ["deleted", None, None],
    },
    "LABEL_RANGE": {
        "code": range(12),
        "tag": ["S", "s ", "N"],
        "amount": [0, 1199.99, 1200],
    },
    "BALANCE": {"code": ACCOUNTS, "version": TIMESTAMPS[-8:]},
    "STATISTIC": {"version": TIMESTAMPS[-16:]},
    "INSTRUMENT": {},
    "REFERRAL": {},
    "MODE": {},
}


def write_edge_case_shop(output_dir: Path, seed: int) -> str:
    generator = _RowGenerator(seed)
    product_names = ["D. Linha", "d.linha ", "Linha", "LINHA ", "Curso de crochê"]
    return write_shop(
        output_dir,
        {
            "doc_headers": [
                generator.row("doc_headers", doc_id=[key], status=["L", "l ", "A"])
                for key in DOC_IDS
            ],
            "instalments": [
                generator.row("instalments", entry_id=[key]) for key in range(1500)
            ],
            "products": [
                generator.row("products", product_id=[key], name=product_names)
                for key in PRODUCT_IDS
            ],
            "partners": [
                generator.row("partners", partner_id=[key], state=[1, 2, 6])
                for key in PARTNER_IDS
            ],
            "order_control": [
                generator.row("order_control", order_ref=[key])
                for key in ORDER_REFS[:250]
            ],
            "signups": [
                generator.row("signups", subscription_id=[key]) for key in range(150)
            ],
            "doc_lines": generator.keyed_rows(
                "doc_lines", 3000, ("doc_id", "line_no"), line_no=range(1, 400)
            ),
            "kit_components": generator.keyed_rows(
                "kit_components", 200, ("kit_id", "component_id")
            ),
            "stock_levels": generator.keyed_rows(
                "stock_levels", 200, ("product_id", "company", "location_code")
            ),
            "product_history": [
                generator.row("product_history", ("kind",), logged_at=TIMESTAMPS[-16:])
                for _ in range(1500)
            ],
            "order_events": [generator.row("order_events") for _ in range(1200)],
            "code_lists": [
                row
                for kind, pools in CODE_LIST_POOLS.items()
                for row in generator.keyed_rows(
                    "code_lists",
                    3 * len(pools.get("code", SMALL_CODES)),
                    ("kind", "code", "version"),
                    **{
                        "kind": [kind],
                        "code": SMALL_CODES,
                        "version": VERSIONS,
                        **pools,
                    },
                )
            ],
        },
    )


class _RowGenerator:
    """Sample rows from per-column value pools, injecting nulls at a 1/12 rate and skewing IDs."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)

    def row(
        self, table: str, required: tuple[str, ...] = (), /, **pools: object
    ) -> dict[str, object]:
        return self._record(arrow_schema(table), VALUE_POOLS | pools, required)

    def keyed_rows(
        self, table: str, count: int, key: tuple[str, ...], /, **pools: object
    ) -> list[dict[str, object]]:
        rows = (self.row(table, key, **pools) for _ in range(count))
        return list({tuple(row[name] for name in key): row for row in rows}.values())

    def _record(
        self, fields, pools: dict, required: tuple[str, ...] = ()
    ) -> dict[str, object]:
        return {
            field.name: self._value(field, pools, field.name in required)
            for field in fields
        }

    def _value(self, field: pa.Field, pools: dict, required: bool) -> object:
        pool = pools.get(field.name) or _get_pool_for_type(field.type)
        if not required and len(pool) != 1 and self._random.random() < 1 / 12:
            return None
        if pa.types.is_struct(field.type):
            return self._record(field.type, pools)
        if pa.types.is_list(field.type):
            return [
                self._record(field.type.value_type, pools)
                for _ in range(self._random.randrange(5))
            ]
        if isinstance(pool, range) and self._random.random() < 0.15:
            return pool[len(pool) // 2]
        return self._random.choice(pool)


def _get_pool_for_type(data_type: pa.DataType) -> object:
    if pa.types.is_decimal(data_type):
        return AMOUNTS if data_type.scale == 2 else QUANTITIES
    if pa.types.is_timestamp(data_type):
        return TIMESTAMPS
    if pa.types.is_integer(data_type):
        return SMALL_CODES
    return {pa.date32(): DAYS, pa.bool_(): [True, False]}.get(
        data_type, ["xa", "XA ", "xb", ""]
    )
