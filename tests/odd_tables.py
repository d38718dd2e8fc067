"""Small input tables of edge cases: nulls, duplicates, ties, extreme values and skewed keys (a third of the rows).

All names, contact details and corrupted records here are synthetic test data.
"""

import datetime
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from remanso.schemas import SALE_COLUMNS
from remanso.sources.retail import INPUT_TABLES
from tests.support import DAY, at

LARGEST_ID = 2**63 - 1
CUSTOMER_IDS = [-LARGEST_ID - 1, 0, *range(1, 25), LARGEST_ID]
PRODUCT_IDS = [-5, 0, *range(1, 20), LARGEST_ID]
OFFICIAL_CATEGORIES = [
    ("Livros", "Lazer"),
    ("LIVROS", "Outro"),
    ("Eletrônicos", None),
    ("Casa e Jardim", "Lar"),
    ("Vazia", "Lar"),
]
CATEGORY_SPELLINGS = ["Livros"] * 6 + [
    "Eletrônicos",
    "Eletro\u0302nicos",
    " casa\u00a0 e\tjardim ",
    "livros ",
]
CATEGORY_SPELLINGS += ["", " ", "😀", "\uffee", None]
AMOUNTS = [
    Decimal(text)
    for text in ("5.00", "5.00", "0.01", "-7.25", "0", "19.99", "99999999999.99")
] + [None]
QUANTITIES = [1, 1, 2, 3, 0, -1, 2**31 - 1, None]
# Day offsets from the start of the test timeline. The last is 1969-12-31.
DAY_OFFSETS = [-1, 0, 4, 4, 5, 16, 17, 21, 22, -20_158]
# Offsets in seconds around window, session, hour and day boundaries.
BOUNDARY_SECONDS = [
    0,
    0.000001,
    29.999999,
    30,
    60,
    90,
    90.000001,
    600,
    1800,
    3600,
    3600.000001,
    5400.000002,
    DAY - 0.000001,
]
DELAYS = [0, 0, 0, 0.5, 60, 90, 601, -45, 3 * DAY, 13 * DAY]

# Raw string values: valid formats are repeated to weight the sampling, followed by nonstandard and invalid ones.
ID_TEXTS = ["1", "2", " 3 ", "+4", "007", "5", "6", "-5", "9223372036854775807"] * 3
ID_TEXTS += ["9223372036854775808", "1e3", "1.0", "", "N/D"]
QUANTITY_TEXTS = ["1", "2", " -3"] * 6 + ["2147483648", "2 un", "  ", "\t1"]
AMOUNT_TEXTS = ["12.34", "7", "0.005", "-0.005", " 1.994"] * 3
AMOUNT_TEXTS += [
    "9999999999999999.995",
    "12,50",
    "R$ 1.234,56",
    "R$ -0,01",
    "1.23,45",
    ".5",
    "NaN",
    "",
]
TIME_TEXTS = [
    "2025-03-14 18:05:09",
    " 2025-03-15 00:00:00",
    "2024-02-29 23:59:59",
    "2025-03-09 02:30:00",
] * 4
TIME_TEXTS += [
    "2025-02-29 10:00:00",
    "2025-03-14",
    "14/03/2025 21:05",
    "14/03/2025 15:05:09",
    "31/04/2025 10:00",
    "",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    "12",
    '"text"',
    '{"evento_id": 1',
    "{} {}",
    "{'evento_id': 1}",
    "{}",
    " {\n} ",
]
REPAIRABLE_BODIES = {
    key: '[{"valor_total": "-0,005", "data_venda": 0}]' for key in (1, 1000)
}
HEADERS = [
    ",".join(SALE_COLUMNS),
    ",".join(f'" {name.upper()}"' for name in reversed(SALE_COLUMNS)),
    "evento_id,categoria,observacao,quantidade,valor_total,data_venda,categoria",
]


def write_tables(data_dir, tables):
    """Write every input table as Parquet; tables missing from `tables` are written empty."""
    for table in INPUT_TABLES:
        rows = [
            dict(zip(table.schema.names, row, strict=True))
            for row in tables.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table.schema)),
            table.path(data_dir),
        )
    return str(data_dir)


def generate_edge_case_tables(seed=0):
    generator = _TableGenerator(seed)
    return {
        "eventos_venda": generator.events(),
        "fila_mensagens": generator.messages(),
        "linhas_csv": generator.file_lines(),
        "vendas_brutas": generator.with_copies(
            [(*generator.sale_texts(nulls=True), None, "loja") for _ in range(200)]
        ),
        "ajustes_venda": generator.adjustments(),
        "cadastro_clientes": [
            (key, *generator.customer(), generator.time())
            for key in CUSTOMER_IDS
            if key not in (3, 4)
        ],
        "mudancas_cliente": generator.customer_changes(),
        "cadastro_produtos": [
            generator.product(key) for key in PRODUCT_IDS if key != 3
        ],
        "cadastro_categorias": OFFICIAL_CATEGORIES,
    }


class _TableGenerator(random.Random):
    def time(self):
        return at(self.choice(DAY_OFFSETS) * DAY) + datetime.timedelta(
            seconds=self.choice(BOUNDARY_SECONDS)
        )

    def later(self, timestamp):
        return (timestamp or self.time()) + datetime.timedelta(
            seconds=self.choice(DELAYS)
        )

    def skewed(self, values):
        return 1 if self.random() < 1 / 3 else self.choice(values)

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 5)
        )
        self.shuffle(rows)
        return rows

    def sale(self):
        return (
            self.skewed(range(150)),
            self.skewed([*CUSTOMER_IDS, None, None]),
            self.skewed([*PRODUCT_IDS, None, None]),
            self.choice(CATEGORY_SPELLINGS),
            self.choice(QUANTITIES),
            self.choice(AMOUNTS),
            self.time() if self.random() < 0.95 else None,
        )

    def events(self):
        sales = self.with_copies([self.sale() for _ in range(600)])
        return self.with_copies([(*sale, self.later(sale[-1])) for sale in sales])

    def adjustments(self):
        return self.with_copies(
            [
                (key, self.choice("IUDDd"), self.time(), *self.sale())
                for key in range(120)
            ]
        )

    def customer(self):
        return (
            self.choice(["Ana", "ANA ", "", None]),
            self.choice(
                [
                    None,
                    "",
                    " ",
                    *(
                        f"{prefix}{i}@x.example"
                        for prefix in ("a", " A")
                        for i in range(9)
                    ),
                ]
            ),
            self.choice(
                [
                    None,
                    None,
                    "-",
                    "n/d",
                    "(00) 1",
                    "001",
                    *(f"00 9{i}" for i in range(12)),
                ]
            ),
            self.choice(["SP", "SP", "sp", "", None]),
            self.choice(["varejo", "varejo", None]),
        )

    def customer_changes(self):
        def make_change(key):
            return (
                key,
                self.choice("IUUUDd"),
                self.time(),
                self.skewed(CUSTOMER_IDS),
                *self.customer(),
            )

        return self.with_copies([make_change(key) for key in range(-9, 90)])

    def product(self, product_id):
        name = self.choice(["Livro azul", "CABO curto ", "", None])
        description = self.choice(["", None, "capa dura", "muito longa 😀 " * 3_000])
        successor_id = self.choice([None, None, product_id, 999, 1, *PRODUCT_IDS])
        brand = self.choice(["Marca", None])
        return (
            product_id,
            name,
            description,
            brand,
            self.choice(CATEGORY_SPELLINGS),
            self.choice(AMOUNTS),
            successor_id,
        )

    def sale_texts(self, nulls=False):
        categories = [spelling or "" for spelling in CATEGORY_SPELLINGS] + ['a, "b"']
        pools = [
            ID_TEXTS,
            ID_TEXTS,
            ID_TEXTS,
            categories,
            QUANTITY_TEXTS,
            AMOUNT_TEXTS,
            TIME_TEXTS,
        ]
        return [
            None if nulls and self.random() < 0.03 else self.choice(pool)
            for pool in pools
        ]

    def body(self):
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_BODIES)
        sale = dict(zip(SALE_COLUMNS, self.sale()))
        sale["valor_total"] = self.choice([12.5, "0.005", -3, 1.994999, None])
        sale["data_venda"] = self.time().replace(tzinfo=None).isoformat() + self.choice(
            ["", "Z", "-03:00"]
        )
        for name in self.sample(
            [*SALE_COLUMNS, "canal", "cupom", "Canal", 'a"b', "ç.x", ""], 2
        ):
            sale[name] = self.choice(
                [None, None, "7", "dois", 2.5, True, [], {"canal": "dentro"}]
            )
        return json.dumps(
            sale, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def messages(self):
        sent_times = {
            (self.skewed(range(150)), self.randint(1, 200)): self.time()
            for _ in range(300)
        }
        return [
            (
                *key,
                self.choice(["web", "a/b c", None]),
                sent_at,
                self.later(sent_at),
                self.body(),
            )
            for key, sent_at in sent_times.items()
        ] + [
            (key, 999, "web", at(0), at(0), body)
            for key, body in REPAIRABLE_BODIES.items()
        ]

    def csv_line(self, header):
        if self.random() < 0.15:
            return self.choice(
                [
                    "",
                    " ",
                    header,
                    "TOTAL,3",
                    '1,2,3,Li"vros,1,2,3',
                    '1,2,3,"aberto,1,2,3',
                    ",,,,,,",
                ]
            )
        values = dict(zip(SALE_COLUMNS, self.sale_texts()))
        fields = [
            values.get(name.strip('" ').lower(), "nota") for name in header.split(",")
        ]
        return ",".join(map(self.csv_field, fields))

    def csv_field(self, text):
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or self.random() < 0.1
            else text
        )

    def file_lines(self):
        file_names = [
            "a.csv",
            "_b.csv",
            "dia 1/ç+%20.csv",
            "../fora.csv",
            "x=1/[c].csv",
            "z.csv",
        ]
        files = {
            name: list(
                enumerate(
                    [
                        header,
                        *(
                            self.csv_line(header)
                            for _ in range(self.choice([4, 30, 120]))
                        ),
                    ],
                    1,
                )
            )
            for name, header in zip(file_names, HEADERS * 2)
        }
        files["copy.csv"] = files["a.csv"]
        files["copy with gaps.csv"] = [
            (line_number * 3 - 2, text) for line_number, text in files["a.csv"]
        ]
        files["no header.csv"] = files["a.csv"][1:]
        files["broken header.csv"] = [(1, 'evento"id'), (2, "1")]
        files["only header.csv"] = files["only header again.csv"] = [(1, HEADERS[0])]
        arrival_times = {name: self.time() for name in files}
        return [
            (name, *line, arrival_times[name])
            for name, lines in files.items()
            for line in lines
        ]
