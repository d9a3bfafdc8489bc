"""Copy a warehouse and add edge-case rows: nulls, whitespace padding, duplicates, hot keys, ties and malformed names.

All names, tax IDs, addresses, LLM responses and corrupted strings here are synthetic test data.
"""

import csv
import io
import shutil
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

OWNERS = [
    "TRIBUTARIO",
    " tributario\u00a0",
    "A-B",
    "A_B",
    "$$$",
    "007",
    "O" * 70,
    "nan",
    " ",
    None,
]
TABLES = [
    "GUIA",
    "guia",
    "GUIAS",
    "NOTA_ICMS",
    "ICMS",
    "TIPO_IMOVEIS",
    "ACCESS",
    "ITENS",
    "AÇÕES",
    "S",
    "_" * 33,
    "",
    None,
    "LOG_ID",
    "HISTORICO_DE_INFORMACOES_DO_PROCESSO_DE_LEILOES",
    "T" * 76 + " " + "X" * 9,
    "T" * 76 + " " + "Y" * 9,
]
COLUMNS = [
    "ID",
    "id",
    "DATA",
    "ABC_",
    "AB_CDE",
    "",
    None,
    "dat nascimento",
    "_DAT_X",
    "DAT_",
    "E-MAIL",
    "NUM_CPF_CNPJ",
    "NOM_😀",
    "😀😀😀_HORA",
    "FLG_OK",
    "QTD_DIA",
    "VLR_X",
    "COD_GUIA",
    "DSC_EMAIL",
    "NUM_CEP\t",
    "TXT_NOTA",
    "NUM_PLACA",
    "DESCRIÇÃO_QUANTIDADE__DATA_DO_DOCUMENTO_X",
    "C" * 85,
    "C" * 86,
    "NUM_CNPJ",
    "NOM_FONE",
    "SIG_UF",
    "_" * 31,
]
TYPES = [
    "VARCHAR2",
    "varchar2 ",
    "NCHAR",
    "NUMBER",
    "DATE",
    "TIMESTAMP(6)",
    "RAW",
    "CLOB",
    "XMLTYPE",
    "T" * 50,
    None,
]
NUMBERS = [
    None,
    "",
    "0",
    "0",
    "1",
    "14",
    "65",
    "200",
    "-1",
    "-0.5",
    "+7",
    "12.9",
    ".5",
    "3.",
    "1.2E+03",
    "1e-2",
    "1.234.567",
    "?",
    "\u20031\n",
    "1e30",
    "99999999999999999999",
    "5000000000",
    "NaN",
    "0x10",
    "1d",
]
FLAGS = [None, "Y", " sim ", "N", "NÃO", "0.9", "-1", "1e0", "talvez", "on"]
CONSTRAINTS = [
    None,
    None,
    None,
    "",
    ";",
    "PK_A (PRIMARY KEY, ENABLED)",
    "x (primary key, enabled)",
    "X (PRIMARY KEY)",
    "X (PRIMARY KEY, DISABLED); CK_1 (CHECK, ENABLED)",
    "A_UK12 (UNIQUE, ENABLED);B(UNIQUE,ENABLED)",
    "UK_A (UNIQUE, ENABLED)",
    "R (FOREIGN KEY, ENABLED)",
    "CK (CHECK (A > 0), ENABLED); fk_r\u00a0(FOREIGN KEY, ENABLED) ",
    "UNIQUE_X (CHECK, ENABLED)",
    "two words (UNIQUE, ENABLED)",
    "A) (FOREIGN KEY,\nENABLED)",
]
COMMENTS = [
    None,
    "",
    " N/A ",
    "<NA>",
    "none",
    "Texto",
    'Com "aspas"; e\r\nlinha d\'água',
    "Longo " * 60,
    "\u200b",
]
EDGE_CASE_VALUES = [
    None,
    "",
    " NULL ",
    "nan",
    "N/A",
    "52998224725",
    "cpf 529.982.247-25",
    "11111111111",
    "529982247",
    "11222333000181",
    "12.abc.345/01de-35",
    "AAAAAAAAAAAA45",
    "cnpj 11222333000181",
    "ana@example.com",
    " ANA@example.com\u3000",
    "ana@example.com\nx",
    "01310-100",
    "٠١٣١٠١٠٠",
    "(85)3000-1234",
    "2024-99-99",
    "31/01/2024\u200b",
    "ABC1D23",
    "CE",
    "é",
    "e\u0301",
    "😀",
    "～",
    "longo " * 900,
    "longo " * 900 + "!",
]
LLM_RESPONSES = [
    None,
    "",
    '{"comment": " Bom. "}',
    '{"comment": 5}',
    '{"comment": {"a": 1}}',
    "{'comment': 'x'}",
    '{"comment": "a"} {"comment": "b"}',
    "} sem {",
    '```json\n{"comment": "D\'água"}\n```',
    '{"comment": "a\nb"}',
    "12",
    '"texto"',
    "null",
    "1, 2",
]
ERROR_MESSAGES = [None, "", " ", "Tempo\n\tesgotado", "falha  " * 80]

FIXED_TIMESTAMP = datetime(2025, 3, 1)


def build_edge_case_warehouse(source_dir: Path, target_dir: Path) -> None:
    rng = Random(7)
    row_generators = {
        "dictionary_export": _generate_export_lines,
        "dictionary_updates": _generate_update_lines,
        "dictionary_files": _generate_dictionary_files,
        "sample_files": _generate_sample_files,
        "sample_rows": _generate_sample_rows,
        "comment_replies": _generate_llm_responses,
        "contribuinte": _generate_taxpayers,
        "nota_fiscal": _generate_invoices,
    }
    for path in sorted(source_dir.glob("*.parquet")):
        if path.stem not in row_generators:
            shutil.copyfile(path, target_dir / path.name)
            continue
        table = pq.read_table(path)
        rows = table.to_pylist()
        rows += row_generators[path.stem](rng, rows)
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, table.schema), target_dir / path.name)


def _generate_dictionary_line(chance: Random) -> dict:
    choices = {
        "owner": OWNERS,
        "table_name": TABLES,
        "column_name": COLUMNS,
        "data_type": TYPES,
        **dict.fromkeys(
            ("data_length", "data_scale", "num_rows", "num_nulls", "num_distinct"),
            NUMBERS,
        ),
        **dict.fromkeys(("nullable", "default_on_null"), FLAGS),
        "constraints": CONSTRAINTS,
        **dict.fromkeys(("col_comments", "tab_comments"), COMMENTS),
    }
    return {name: chance.choice(values) for name, values in choices.items()}


def _generate_export_lines(chance: Random, existing: list[dict]) -> list[dict]:
    lines = [_generate_dictionary_line(chance) for _ in range(900)]
    lines += [
        {**_generate_dictionary_line(chance), "owner": "A_B", "table_name": "GUIA"}
        for _ in range(60)
    ]
    lines += [
        {
            "owner": "A_B",
            "table_name": "GUIAS",
            "column_name": "DSC_EMAIL",
            "data_type": "VARCHAR2",
        }
    ] * 40
    for i in range(9):
        base_row = {"owner": "ANEL", "table_name": f"ELO_{i}", "data_type": "NUMBER"}
        lines.append(
            {
                **base_row,
                "column_name": f"COD_{i}",
                "constraints": "PK_E (PRIMARY KEY, ENABLED)",
            }
        )
        lines.append(
            {
                **base_row,
                "column_name": f"COD_{(i + 1) % 7}",
                "constraints": "FK_E (FOREIGN KEY, ENABLED)",
            }
        )
    line_numbers = chance.sample(
        [*range(-600, 0), *range(10**12, 10**12 + 900)], len(lines)
    )
    return [{**line, "line_no": line_no} for line, line_no in zip(lines, line_numbers)]


def _generate_update_lines(chance: Random, existing: list[dict]) -> list[dict]:
    lines = [
        {
            **_generate_dictionary_line(chance),
            "line_no": -i,
            "exported_at": FIXED_TIMESTAMP
            + timedelta(microseconds=chance.randrange(3)),
        }
        for i in range(1, 250)
    ]
    return lines + chance.choices(lines, k=40)


def _generate_sample_rows(chance: Random, existing: list[dict]) -> list[dict]:
    def generate_cell() -> dict | None:
        cell = {
            "column_name": chance.choice(COLUMNS),
            "cell_text": chance.choice(EDGE_CASE_VALUES),
        }
        return cell if chance.random() < 0.95 else None

    return [
        {
            "row_seq": -i,
            "owner": chance.choice(["a_b "] * 3 + OWNERS[:-1]),
            "table_name": chance.choice(
                ["GUIA", "guias"] * 5 + [name for name in TABLES if name is not None]
            ),
            "fetched_at": FIXED_TIMESTAMP + timedelta(hours=chance.randrange(99)),
            "cells": [generate_cell() for _ in range(chance.randrange(14))],
        }
        for i in range(1, 700)
    ]


def _generate_llm_responses(chance: Random, existing: list[dict]) -> list[dict]:
    responses = [
        {
            "reply_id": -i,
            "owner": chance.choice(OWNERS[:5]),
            "table_name": chance.choice(TABLES) or "",
            "column_name": chance.choice([None] * 4 + COLUMNS),
            "replied_at": FIXED_TIMESTAMP + timedelta(days=chance.randrange(2)),
            "reply_text": chance.choice(LLM_RESPONSES),
            "error_text": chance.choice(ERROR_MESSAGES),
        }
        for i in range(1, 3000)
    ]
    return responses + responses[:50]


def _fuzz_row(chance: Random, row: dict, **overrides) -> dict:
    """Copy a row, replacing strings with edge-case values and randomly nulling other columns, then apply overrides."""
    return {
        **{
            name: (
                chance.choice(EDGE_CASE_VALUES)
                if isinstance(value, str)
                else chance.choice([value, value, None])
            )
            for name, value in row.items()
        },
        **overrides,
    }


def _generate_taxpayers(chance: Random, existing: list[dict]) -> list[dict]:
    just_past_midnight = _fuzz_row(
        chance,
        existing[0],
        cod_contribuinte=0,
        dat_cadastro=FIXED_TIMESTAMP + timedelta(0, 0, 1),
    )
    return [just_past_midnight] + [
        _fuzz_row(chance, row, cod_contribuinte=-i) for i, row in enumerate(existing, 1)
    ]


def _generate_invoices(chance: Random, existing: list[dict]) -> list[dict]:
    invoices = [
        _fuzz_row(
            chance,
            row,
            seq_nota=-i,
            dat_recepcao=FIXED_TIMESTAMP + timedelta(minutes=chance.randrange(-90, 90)),
        )
        for i, row in enumerate(existing[:300], start=1)
    ]
    return invoices + invoices[:1] * 400


def _encode_csv_with_random_dialect(chance: Random, records: list[list]) -> bytes:
    buffer = io.StringIO()
    quoting = chance.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, delimiter=chance.choice(",;\t|"), quoting=quoting).writerows(
        records
    )
    return buffer.getvalue().encode(
        chance.choice(["utf-8", "utf-8-sig", "cp1252", "latin1"]), "replace"
    )


def _build_file_rows(contents: dict[str, bytes]) -> list[dict]:
    return [
        {"file_path": path, "modified_at": FIXED_TIMESTAMP, "file_bytes": content}
        for path, content in contents.items()
    ]


def _generate_dictionary_files(chance: Random, existing: list[dict]) -> list[dict]:
    def generate_dictionary_csv(n_rows: int = 80) -> bytes:
        header = [*_generate_dictionary_line(chance), " is_pk", "Owner"]
        overrides = dict(
            table_name="Guia",
            column_name="TXT_NOTA",
            data_type="CLOB",
            num_rows="",
            constraints="",
        )
        records = [
            {**_generate_dictionary_line(chance), **(overrides if i == 0 else {})}
            for i in range(n_rows)
        ]
        return _encode_csv_with_random_dialect(
            chance, [header] + [[*record.values(), "Y", "OUTRO"] for record in records]
        )

    return _build_file_rows(
        {
            "metadados_a-b.csv": generate_dictionary_csv(),
            "z/METADADOS_A b.CSV": generate_dictionary_csv(),
            "x/metadados_007.csv": generate_dictionary_csv(),
            "x/metadados_+.csv": generate_dictionary_csv(),
            "x/metadados_.csv": generate_dictionary_csv(),
            "x/metadados_vazio.csv": generate_dictionary_csv(),
            "y/metadados_vazio.csv": b"",
            "x/metadados_cabecalho.csv": generate_dictionary_csv(0),
            "x/metadados_cortado.csv": generate_dictionary_csv() + b'"sem fim',
            "x/metadados_pobre.csv": b"OWNER;DATA_TYPE\nA;B\n",
            "x/metadados_nota.txt": b"\x00\xff",
        }
    )


def _generate_sample_files(chance: Random, existing: list[dict]) -> list[dict]:
    def generate_sample_csv() -> bytes:
        return _encode_csv_with_random_dialect(
            chance,
            [COLUMNS]
            + [
                chance.choices(EDGE_CASE_VALUES, k=chance.randrange(20, 29))
                for _ in range(25)
            ],
        )

    return _build_file_rows(
        {
            "p/a_b/guia.csv": generate_sample_csv(),
            "q/A-B/Amostra_Guia.CSV": generate_sample_csv(),
            "q/a b/sample_data_guias.csv": generate_sample_csv(),
            "q/a b/samples_itens.csv": generate_sample_csv(),
            "007/dados_log id.csv": generate_sample_csv(),
            "007/icms.csv": b"ID,DATA\n1,2,3\n",
            "007/access.csv": b"ID,DATA\r\n",
            "007/s.csv": b'\n\r\nNOM_FONE\n5" disco\n"a"b\n\x81\n \n""\nfim\rda linha',
            "007/data_.csv": generate_sample_csv(),
            "007/metadados_guia.csv": generate_sample_csv(),
            "sem_pasta.csv": generate_sample_csv(),
        }
    )
