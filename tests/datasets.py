"""Helpers for loading stored test datasets and generating empty and edge-case ones.

All data below is synthetic, including the names, paths and malformed messages.
"""

import functools
import math
import os
import random
from collections import namedtuple
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from streamtally.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The timestamps span the training cutoff and a night on which many time zones switch to DST.
START = datetime(2025, 3, 7, 23, 30)
DST_GAP_TIME = datetime(2025, 3, 9, 2, 15)

EVOLUTIONS = [
    *["Fox"] * 8,
    *[
        " red FOX ",
        "red fox",
        "fox\u3000",
        "Box",
        "Bot",
        "Boat",
        "Foxx",
        "x",
        "Straße",
        "STRASSE",
    ],
    *[
        "ßeta",
        "ǆem",
        "ΟΔΟΣ",
        "ıs",
        "is",
        "İs",
        "🦊",
        "🦊🦊",
        "\uffeb",
        "a,b",
        'say "hi"',
    ],
    *["two\nlines", "a much too long label", "None", "", " \t", None],
]
ACTIONS = [
    "Dig",
    "dig ",
    "DIG",
    "Maß",
    "MASS",
    "nap, long",
    "back\\slash",
    "x" * 3000,
    "",
    None,
]
AUTHORS = [
    *["Ann"] * 5,
    *["ann", " Ann\u00a0", "Bø", "Weiß", "WEISS", "unknown", "null", "", " ", None],
]
MESSAGES = [
    "hello",
    'a "b", c',
    "cr\rlf\r\n",
    "é雲🌋" * 40,
    "\\N",
    "\x00",
    " padded ",
    "",
    None,
]

JSON_VALUES = [
    *[
        '"Fox"',
        '" red FOX "',
        '"\\u00dfeta"',
        '"\\ud83e\\udd8a"',
        '""',
        '"false"',
        '" YES "',
    ],
    *[
        '"12"',
        '"0"',
        '"[]"',
        '"null"',
        "true",
        "false",
        "null",
        "0",
        "0.0",
        "-0.0",
        "0e0",
    ],
    *[
        "1",
        "1.0",
        "-7",
        "2.5",
        "9223372036854775807",
        "9223372036854775808",
        "[]",
        "{}",
    ],
    *["1e999", "1" * 45, "0.12345678901234567891", "1.50", "1E+2", '"v1.0"', '"|1|"'],
    "[ false ]",
    '{"z": 1, "a": [2.50, "é"]}',
]
TIMES = [
    *["2025-03-09T02:30:00+00:00", "2025-03-09 02:30:00", "2025-03-04T05:06:07.08Z"],
    *[
        "2025-03-04T23:59:59.999999-00:30",
        "2024-02-29T00:00:00+23:59",
        "1969-12-31T23:59:59.5",
    ],
    *[
        "2025-02-29T00:00:00",
        "2025-03-04T24:00:01",
        "2025-03-04T05:06:60",
        "2025-03-04",
        "soon",
    ],
    *[
        "2025-03-04T05:06:07.1234567",
        "2025-03-04T05:06:07\\n",
        "2025-03-04T05:06:07+24:00",
    ],
]
MALFORMED_PAYLOADS = [
    *[None, b"", b" \t\r\n", "\u2003".encode()],
    *[b"\xff\xfe", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe9\x9b"],
    *[
        b"{}",
        b"{bad",
        b"{'author': 'Ann'}",
        b'{"author": "Ann"} junk',
        b'{"author": "Ann"}]',
    ],
    *[
        b'{"author": "Ann"},{}',
        b'{"author": "Ann",}',
        b'[{"author": "Ann"}]',
        b"3",
        b"null",
        b'""',
    ],
    *[
        b'{"timestamp": "t", "temperature": NaN}',
        b'{"timestamp": "t", "temperature": 1e999}',
    ],
    *[b'{"Author": "Ann"}', b'{"is_valid": {"a": 1, "a": 2}}', b' \n{"author": 1} '],
]
CSV_LINES = [
    "event,species,chosen_evolution,chosen_action,is_valid,message,author,ts,event_id\r",
    "evolution_attempt",
    ",,,,,,,,",
    'evolution_attempt,"","Fox",,"yes"\r\n',
    'evolution_attempt,s,"unclosed, ""quote""\r',
    'evolution_attempt,s,Fox,a,1,"line\r\nbreak",w,t,007,surplus,cells\r\r\n',
    "evolution_attempt,s,back\\,a, T ,m,w,t,1234567890123456789",
    "heartbeat,s,Fox,a,y,m,w,t,-1",
    "evolution_attempt,s,Fox,a,2,m,w,t,١٢",
    'evolution_attempt,s,Fox,a,True,"' + 'a,""b' * 5000 + '",w,t,1',
]
POST_FILES = [
    *[
        None,
        "",
        " ",
        "[]",
        "{}",
        "null",
        '"[]"',
        "[1,]",
        "[{}],",
        "[{}]]",
        '[{"author": "cut',
    ],
    '[{"author": "Ann", "author": "Bø", "message": null, "extra": {"n": 1.50}}, 3, null, "s", []]',
    "[\n"
    + ",\n".join(f'{{"author": {v}, "message": {v}}}' for v in JSON_VALUES)
    + "]\n",
]
COOK_FILES = [
    *[
        None,
        "",
        "\n",
        "timestamp,temperature",
        "timestamp,temp_f\nt,1\n",
        "Temperature\n1\n",
    ],
    "temperature\n" + "142.0\n142.2\n" * 4,
    "timestamp,temperature\r\nt,70.2\r\n\r\nt,70.4\r\nt,70.2",
    '\n"temperature",timestamp,temperature\n1,t,150\n'
    '2,"a\r\n\r\n""b""",150.1\n3,"",\n4\n5,t,150,x\n',
    "timestamp,temperature\nt,ERR\nt,NaN\nt,inf\nt,1.2F\nt,1.2d\n"
    't,"1,2"\nt,1.5e+02\n, +.5 \nt,5.\n',
    'timestamp,temperature\nt,1e999\nt,0x1p3\nt,1_0\nt,-\n""\n,\n \nt,"-40"\nt,"unclosed\n1',
]


def get_dataset_dir(scale_factor):
    """Return the directory of the stored dataset for the given scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@functools.cache
def load(data_dir):
    """Load each table in ``data_dir`` as a list of named tuples, sorted by its first column."""
    tables = {}
    for name in SCHEMAS:
        table = pq.read_table(table_path(data_dir, name))
        row_type = namedtuple("Row", table.column_names)
        tables[name] = sorted(
            (row_type(**record) for record in table.to_pylist()), key=lambda r: r[0]
        )
    return SimpleNamespace(**tables)


def write_tables(data_dir, n_files=1, **tables):
    """Shuffle each table's rows into ``n_files`` Parquet files. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        random.Random(1).shuffle(rows)
        path = Path(table_path(data_dir, name))
        path.mkdir(parents=True)
        for part in range(n_files):
            table = pa.Table.from_pylist(rows[part::n_files], schema)
            pq.write_table(table, path / f"part-{part}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed=0):
    """Generate small tables with nulls, ties, skewed keys, heavy duplication and malformed text."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_ids(n):
        return sorted(rng.sample(range(-50, 5 * n), n - 1)) + [2**62]

    def random_timestamp():
        offset = timedelta(
            seconds=15 * rng.randrange(300), microseconds=choice([0, 0, -1, 80_000])
        )
        return choice([START, DST_GAP_TIME]) + offset

    def random_is_valid():
        return choice([True, False, False, None])

    def random_temperature():
        return choice(
            [*[142.0, 142.2] * 15, 70.2, 143.9, 0.0, -40.0, math.nan, math.inf, None]
        )

    def random_smoker_id():
        return choice([7, 7, 7, 2**60 + 1, None])

    def make_topic_rows(messages, *column_generators):
        payloads = [
            *MALFORMED_PAYLOADS,
            *MALFORMED_PAYLOADS[:4],
            *(text.encode() for text in messages),
        ]
        rng.shuffle(payloads)
        offsets = random_ids(len(payloads))
        return [
            (offset, random_timestamp(), payload, *(f() for f in column_generators))
            for offset, payload in zip(offsets, payloads)
        ]

    def make_json_object(**fields):
        pairs = [
            f'"{name}": {value}'
            for name, value in fields.items()
            if rng.random() > 0.05
        ]
        shadowed_pairs = (
            [f'"{choice(list(fields))}": "shadowed"'] if rng.random() < 0.1 else []
        )
        return "{" + ", ".join(shadowed_pairs + pairs) + "}"

    def make_attempt_json():
        return make_json_object(
            event=choice(
                ['"evolution_attempt"'] * 6 + ['"Evolution_Attempt"', "null", "[]"]
            ),
            **{
                name: choice(JSON_VALUES)
                for name in ["chosen_evolution", "is_valid", "event_id"]
            },
            ts=choice([f'"{text}"' for text in TIMES] + ["null", "17"]),
        )

    def make_reading_json():
        temperature = choice(["142.0", "142.2", "142", "1.422e2"] * 40 + JSON_VALUES)
        return make_json_object(timestamp=choice(JSON_VALUES), temperature=temperature)

    def make_attempt_csv():
        evolution = (choice(EVOLUTIONS) or "").replace('"', '""')
        is_valid = choice(["True", "False", " YES ", "no", "0", ""])
        return choice(
            [f'evolution_attempt,s,"{evolution}",a,{is_valid},m,w,t,5\r'] * 30
            + CSV_LINES
        )

    def make_attempt_row(attempt_id):
        event = choice(
            ["evolution_attempt"] * 8 + ["heartbeat", "evolution_attempt ", None]
        )
        choice_fields = (
            choice(["Cub", "cub", None]),
            choice(EVOLUTIONS),
            choice(ACTIONS),
        )
        message_fields = (
            choice(MESSAGES),
            choice(AUTHORS),
            choice([random_timestamp()] * 9 + [None]),
        )
        event_id = choice([rng.randrange(150)] * 12 + [None, -3, 2**63 - 1])
        run_id = choice([1, 1, 1, 2, rng.randrange(3, 30), None])
        return (
            attempt_id,
            random_timestamp(),
            run_id,
            event,
            *choice_fields,
            random_is_valid(),
            *message_fields,
            event_id,
        )

    def make_log_row(log_id):
        account = choice(["kim", "k.m$", "", None]), choice(
            ["/home/kim", "/var/f", "", None]
        )
        sensitive_text = "skim k.m$ /home/kim/x /var/f/app C:\\app\\in {0}\n"
        message = choice(
            [f"sent: {make_attempt_csv()}"] * 6
            + [sensitive_text, sensitive_text, "sent: ", "Sent: a,b", None]
        )
        return (
            log_id,
            choice([1, 2]),
            START,
            "INFO",
            *account,
            choice(["C:\\app", None]),
            message,
        )

    attempts = [make_attempt_row(attempt_id) for attempt_id in random_ids(400)]
    posts = [
        (
            post_id,
            choice([random_timestamp()] * 9 + [None]),
            choice(MESSAGES),
            choice(AUTHORS),
        )
        for post_id in random_ids(300)
    ]
    return {
        "evolution_rules": [
            (rule_id, choice(EVOLUTIONS), choice(ACTIONS + MESSAGES))
            for rule_id in random_ids(40)
        ],
        "attempt_choices": [
            (
                choice_id,
                random_timestamp(),
                choice(["Cub", 'a,"b"', None]),
                choice(EVOLUTIONS),
                choice(ACTIONS + MESSAGES),
            )
            for choice_id in random_ids(300)
        ],
        "post_files": [
            (file_id, f"{file_id}.json", random_timestamp(), text)
            for file_id, text in enumerate(POST_FILES * 2)
        ],
        "cook_files": [
            (file_id, f"{file_id}.csv", random_timestamp(), random_smoker_id(), text)
            for file_id, text in enumerate(COOK_FILES * 5)
        ],
        "post_topic": make_topic_rows(
            make_json_object(author=choice(JSON_VALUES)) for _ in range(150)
        ),
        "reading_topic": make_topic_rows(
            (make_reading_json() for _ in range(350)), random_smoker_id
        ),
        "attempt_json_topic": make_topic_rows(make_attempt_json() for _ in range(300)),
        "attempt_csv_topic": make_topic_rows(
            [*CSV_LINES, *(make_attempt_csv() for _ in range(200))]
        ),
        "attempts": attempts + attempts[::9] + [attempts[200]] * 200,
        "posts": posts + posts[::9] + [posts[100]] * 200,
        "readings": [
            (
                reading_id,
                random_smoker_id(),
                choice([1, 1, 2, None]),
                choice([random_timestamp()] * 20 + [None]),
                random_temperature(),
            )
            for reading_id in random_ids(600)
        ],
        "process_logs": [make_log_row(log_id) for log_id in random_ids(200)],
    }
