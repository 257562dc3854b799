"""Generators for small tables of edge-case data.

All data is synthetic, and much of it is deliberately malformed: padding, quotes, embedded newlines,
non-BMP characters, gaps, ties and orphaned foreign keys.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from arrearflow.layout import FINAL_COLUMNS, LOAD_TIME_COLUMNS
from tests.support import make_movement, record

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "\t",
        " \t ",
        "    ",
        " " * 8,
        " " * 11,
        "\xa0x\xa0",
        " a\t",
        "\t a",
        "\x0cx\x01",
    ],
    *[
        "Null",
        "None",
        "NULL",
        "0",
        "00",
        "12\n",
        "\r\n7",
        "a\r\nb",
        "a\nb",
        "a\rb",
        "#x",
        "١٢",
    ],
    *[
        "a|b",
        'a"b',
        '"q"',
        '""',
        "a\\b",
        "a\\",
        '\\"|',
        "a,b",
        "Ñandú",
        "😀",
        "\uffff",
        "a'b",
    ],
]

FIELD_VALUES = {
    "cve_patron": [
        "A0000001",
        "A0000001",
        "a0000001",
        "B2",
        " B2",
        "Ñ😀3",
        "C4",
        "D5",
        "E6",
    ],
    "periodo": ["202212", "202301", "202213", " 20221", "\t2022", "189912", "20 2"],
    "credito": ["100000001", "7", " 7", "007", "8", "9", "10", "11", "X1"],
    "fec_movto": [
        "2022-01-10",
        "2022-03-01",
        "2024-02-29",
        "2022-02-30",
        "2100-01-01",
        "2022-1-1",
    ],
    "tipo_registro": ["01", "02", "14"],
    "fec_captura": [
        "13/03/2022",
        "13/03/2022",
        "06/11/2022",
        "01/01/1900",
        "31/04/2022",
    ],
    "cve_delegacion": ["39", "40", "01", "3", "391"],
    "cve_subdelegacion": ["11", "58", "56", "911", "1"],
    "cve_deleg_usuario": ["39", "40"],
    "cve_subdel_usuario": ["11", "58"],
    "usuario": ["USER1", "USER1", "user1", "U 2"],
    "hora_captura": [
        "01:45:00",
        "02:15:00",
        "02:45:01",
        "03:00:00",
        "23:59:59",
        "24:00:00",
    ],
}

DATA_FILE_NAMES = [
    *["EACEMEX_202211_A.txt"] * 5,
    *["EACEMEX_202301_B.TXT"] * 3,
    *[
        "EACEMEX_.txt",
        "EACEMEX__202301.txt",
        "EACEMEX_ 20 1 .txt",
        "EACEMEX_Año😀 1+%20:[x]@.txt",
    ],
    *["CIFRAS_202211_A.txt"] * 2,
    *[
        "CIFRAS_202301_B.txt",
        "C_.txt",
        "_202301.txt",
        "C__202301.TXT",
        "C_orphan.txt",
        ".txt",
    ],
    *[
        "EACEMEX.txt",
        "eacemex_202301_C.txt",
        "ÁÉ ç º_x.txt",
        "7@C_x.txt",
        "EACEMEX_202301.Txt",
    ],
    *["EACEMEX_202301.txt.gz", "a b.csv", "_é.csv", "upper.CSV", "no ending"],
]

CONTROL_TOTAL_LINES = [
    "12",
    "REG. ESC EN ARCH   : 1,2",
    "REG. ESC EN ARCH   :\t3",
    "9" * 19,
    "",
    " 007 ",
]

ERROR_TYPES = [
    ("0", ""),
    ("1.0", "Bad parameter"),
    ("2.2", "Loading failed"),
    ("X", "Odd"),
]

OFFICE_PARENTS = {
    "3911": None,
    "3958": "3956",
    "3956": "4011",
    "4011": "3911",
    "4058": "4058",
    "4056": "4058",
    "0111": "0158",
    "0158": "9999",
    "311": "",
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for all nine tables, keyed by table name."""
    random = Random(seed)
    files, lines = _generate_landing_rows(random)
    return {
        "landing_files": files,
        "landing_lines": lines,
        "movements": _generate_movements(random),
        "staged_lines": _generate_staged_lines(random),
        "payment_rows": _generate_payments(random),
        "step_results": _generate_step_results(random),
        "audit_log": [
            _random_audit_row(random, row_id)
            for row_id in random.sample(range(5000), 500)
        ],
        "offices": [
            (code, "Office", _random_value_or_edge_case(random, ["N"]), parent)
            for code, parent in OFFICE_PARENTS.items()
        ],
        "error_types": ERROR_TYPES,
    }


def _random_value_or_edge_case(
    random: Random, choices: list, edge_case_rate: float = 0.2
) -> str | None:
    return random.choice(
        [None] * 8 + EDGE_CASE_STRINGS if random.random() < edge_case_rate else choices
    )


def _random_timestamp(random: Random) -> datetime:
    """Return a timestamp near a DST transition or period boundary, with frequent ties."""
    day = random.choice(
        [(2022, 3, 13), (2023, 7, 1), (2023, 9, 1), (2023, 11, 5), (2024, 1, 1)]
    )
    minutes = random.choice([-1, 0, 0, 90, 150, 360, 717, 1500])
    return datetime(*day) + timedelta(
        minutes=minutes, microseconds=random.choice([0, 0, -1])
    )


def _random_record_line(random: Random) -> str:
    override_fields = random.sample(list(FIELD_VALUES), random.choice([0, 1, 2, 12]))
    text = record(
        **{name: random.choice([*FIELD_VALUES[name], ""]) for name in override_fields}
    )
    pos = random.randrange(72)
    variants = [
        "",
        " \t",
        text[:pos],
        f"{text[:pos]},{text[pos:]}",
        f'"{text[:pos]},{text[pos:]}"',
        '""',
    ]
    return random.choice(
        [*[text] * 20, *variants, f" {text}", f"{text}|\\" * 3, f"\ufeff{text}"]
    )


def _random_delimited_line(random: Random, delimiter: str, n_columns: int) -> str:
    edge_cases = [
        "",
        '""',
        " ",
        " a ",
        f'"a{delimiter}b"',
        r'"a\"b"',
        r'"a\\"',
        'a"b',
        "a\\",
        "#",
        "😀",
    ]
    n_fields = random.choice([n_columns] * 5 + [0, 1, n_columns - 1, n_columns + 2])
    return delimiter.join(
        random.choice(["007"] * 5 + edge_cases) for _ in range(n_fields)
    )


def _assign_line_numbers(
    random: Random, source_id: int, texts: list[str]
) -> list[tuple]:
    line_numbers = sorted(
        random.sample(range(1, len(texts) + random.choice([1, 3, 10**6])), len(texts))
    )
    return [(source_id, line_no, text) for line_no, text in zip(line_numbers, texts)]


def _generate_landing_rows(random: Random) -> tuple[list, list]:
    shared_lines = [_random_record_line(random) for _ in range(30)]
    n_records = sum(bool(line.strip(" \t")) for line in shared_lines)
    files = []
    lines = _assign_line_numbers(random, 10**12, shared_lines)
    for file_id, name in zip(
        random.sample(range(-2, 60), len(DATA_FILE_NAMES)), DATA_FILE_NAMES
    ):
        files.append((file_id, name, _random_timestamp(random)))
        if name.startswith("CIFRAS"):
            lines.append((file_id, 4, f"REG. ESC EN ARCH   : {n_records} "))
            continue
        if name.lower().endswith(".csv"):
            texts = [_random_delimited_line(random, ",", 4) for _ in range(60)]
        elif name.startswith("EACEMEX_"):
            new_lines = [
                _random_record_line(random) for _ in range(random.choice([5, 80, 1300]))
            ]
            texts = random.choice(
                [
                    [],
                    shared_lines,
                    shared_lines,
                    shared_lines[::-1],
                    new_lines,
                    new_lines,
                    new_lines,
                ]
            )
        else:
            texts = random.choices(
                CONTROL_TOTAL_LINES, k=random.choice([0, 3, 5, 5, 5])
            )
        lines += _assign_line_numbers(random, file_id, texts)
    random.shuffle(lines)
    return files, lines


def _generate_movements(random: Random) -> list[dict]:
    field_choices = FIELD_VALUES | {
        "anio_corte": ["2022", "2022", "2023", "202", "2022-"],
        "mes_corte": ["01", "02", "04", "11", "12", "13", "201"],
        "cve_delegacion_ant": ["35", "37"],
        "cve_subdelegacion_ant": ["11", "54"],
        "anio_periodo": ["2022"],
    }
    rows = []
    for _ in range(900):
        override_fields = random.sample(
            list(field_choices), random.choice([1, 3, 6, len(field_choices)])
        )
        loaded_at = f"2022-0{random.randint(1, 3)}-01 00:00:00.000000"
        values = {
            name: _random_value_or_edge_case(random, field_choices[name], 0.1)
            for name in override_fields
        }
        rows.append(
            make_movement(**values, **dict.fromkeys(LOAD_TIME_COLUMNS, loaded_at))
        )
    return rows + rows[:50]


def _generate_staged_lines(random: Random) -> list[tuple]:
    header = "|".join(FINAL_COLUMNS)
    headers = [
        header,
        header.upper(),
        "|".join(sorted(FINAL_COLUMNS)),
        header + "|",
        f" {header}",
    ]
    headers += [
        header.replace("periodo", "credito"),
        header.replace("|usuario|", '|"usuario"|'),
    ]
    existing_key_line = "|".join(value or "" for value in make_movement().values())
    lines = _assign_line_numbers(random, 100, ["", " \t"]) + _assign_line_numbers(
        random, 101, [header]
    )
    for stage_id, text in enumerate(headers):
        rows = [
            _random_delimited_line(random, "|", len(FINAL_COLUMNS)) for _ in range(20)
        ]
        lines += _assign_line_numbers(
            random,
            stage_id,
            [" "] * stage_id + [text, *rows, rows[0], existing_key_line],
        )
    return lines


def _generate_payments(random: Random) -> list[dict]:
    rows = [_random_payment(random, row_id) for row_id in range(-3, 400)]
    duplicates = enumerate(rows[:30] + rows[:10], 1000)
    return rows + [
        row | {"row_id": row_id, "source_name": "b.csv"} for row_id, row in duplicates
    ]


def _random_payment(random: Random, row_id: int) -> dict:
    numbers = [
        "0015",
        "-2.5",
        ".5",
        "5.",
        "+1e3",
        "1E-2",
        "1e999",
        "NaN",
        "1d",
        "0x1",
        ".",
        " 7\n",
    ]
    dates = [
        "20240229",
        "20230229",
        "19000229",
        "00010101",
        "00000101",
        "00000000",
        "15821010",
    ]
    field_choices = {
        "source_name": ["a.csv"],
        "cve_patron": FIELD_VALUES["cve_patron"],
        "periodo": FIELD_VALUES["periodo"],
        "cve_delegacion": ["0", "39"],
        "cve_nss": ["123", " " * 5],
        "nombre_trabajador": [
            "A$B_C",
            "x    _????y",
            "yyyy?mmdd",
            "yyyyyyyymmddmmdd",
            "😀" * 33000,
        ],
        "folio_incapacidad": ["F1", "N?one", "$$"],
        "fec_movto_incidencia": [*dates, "yyyymmdd"],
        "fec_ini_desc_info": [*dates, "2023-01-16", "20230116 "],
        "dias_cotizados": ["31", "3,1", "-1", "9" * 40],
        "cuota_b62": ["001", "1Aa", "zzz", "zzzz", "0-0", "ab", "ñ00", " 00"],
        "importe": [
            "1,234.50",
            " -7.5 ",
            "1.234",
            "9" * 12,
            "9" * 13,
            "+1",
            "1.",
            ",,5",
        ],
        "referencia": ["0353A0353", "03035353"],
        "porcentaje": numbers,
        "salario_diario": [*numbers, "9" * 400],
        "prima_riesgo": numbers,
        "factor_ajuste": numbers,
    }
    values = {
        name: _random_value_or_edge_case(random, choices, 0.35)
        for name, choices in field_choices.items()
    }
    return values | {"row_id": row_id, "received_at": _random_timestamp(random)}


def _generate_step_results(random: Random) -> list[dict]:
    targets = [
        "te.movements",
        "lt_x.payment_rows",
        "ten.staged_lines",
        "te.x.movements",
        None,
    ]
    targets += [
        "TE.movements",
        "movements",
        "te_x.other",
        "te_x.movements\n",
        "l.movements",
        None,
    ]
    exceptions = [
        "('boom', '[3.1]')",
        "[[1]] ((a, b)",
        "[",
        "(",
        ")(][",
        "a\n('b\n'[c'",
        "x",
    ]
    steps = [
        {
            "step_id": step_id,
            "run_id": random.randrange(20),
            "process_name": random.choice(["load_lt", "load_lt", "Load", ""]),
            "target_table": random.choice(targets),
            "step_name": _random_value_or_edge_case(random, ["read"]),
            "source_name": _random_value_or_edge_case(random, ["feed"]),
            "run_started_at": _random_timestamp(random),
            "step_started_at": _random_timestamp(random),
            "step_ended_at": _random_timestamp(random) if step_id % 9 else None,
            "error_code": _random_value_or_edge_case(
                random, ["0", "1.0", "2.2", "2.20", "X", "unknown"]
            ),
            "error_text": _random_value_or_edge_case(
                random, [None, "", "no value", "table LOCKED", "😀" * 200]
            ),
            "exception_text": _random_value_or_edge_case(random, exceptions),
        }
        for step_id in range(400)
    ]
    return steps + steps[:60]


def _random_audit_row(random: Random, row_id: int) -> dict:
    return {
        "id": row_id,
        "id_proceso": 7,
        "nom_grupo": f"entry {random.randrange(900)}",
        "nom_tabla": random.choice(["t", "t", "t", "T", "t "]),
        "nom_proceso": _random_value_or_edge_case(random, ["load-t"]),
        "des_capa": random.choice(["lt", "lt", "te", "te", "la", "TE"]),
        "fec_inicio": _random_timestamp(random).replace(
            hour=0, minute=0, second=0, microsecond=0
        ),
        "fec_fin": _random_timestamp(random),
        "num_registros": random.choice([None, 0, 5, 9, 2**40]),
        "num_error": 0,
        "des_error": _random_value_or_edge_case(random, ["first", "second"], 0.5),
        "des_estatus": random.choice(["OK", "OK", "ERROR", "ERROR", "error"]),
    }
