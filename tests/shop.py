"""Synthetic three-table schema that violates every design rule and is small enough to verify by hand."""

HISTORY_TABLE = "HISTORICO_SITUACAO_DOCUMENTO_FISCAL"
LONG_COLUMN = "DESCRICAO_CATEGORIA_PROCESSO_ORIGEM"

_FIELDS = (
    "column_name",
    "data_type",
    "data_length",
    "data_scale",
    "nullable",
    "default_on_null",
    "num_nulls",
    "num_distinct",
    "constraints",
    "col_comments",
)
_TABLES = {
    ("CLIENTE", 100, "Cadastro"): [
        (
            "COD_CLIENTE",
            "NUMBER",
            22,
            0,
            "N",
            "NO",
            0,
            100,
            "PK_CLIENTE (PRIMARY KEY, ENABLED)",
            "Chave",
        ),
        ("NOM_CLIENTE", "VARCHAR2", 80, None, "Y", "NO", 20, 60, None, "Nome"),
        (
            "NUM_CPF",
            "VARCHAR2",
            11,
            None,
            "N",
            "NO",
            0,
            100,
            "CLIENTE_UK1 (UNIQUE, ENABLED)",
            "Documento",
        ),
        ("DSC_EMAIL", "VARCHAR2", 300, None, "Y", "YES", 10, 90, None, "n/a"),
        ("FLG_ATIVO", "CHAR", 3, None, "N", "NO", 0, 2, None, "Ativo"),
    ],
    ("PEDIDOS", 1000, None): [
        (
            "SEQ_PEDIDO",
            "NUMBER",
            22,
            0,
            "N",
            "NO",
            0,
            1000,
            "SYS_C001 (PRIMARY KEY, ENABLED)",
            "Chave",
        ),
        (
            "COD_CLIENTE",
            "NUMBER",
            22,
            0,
            "N",
            "NO",
            0,
            90,
            "REF_CLIENTE (FOREIGN KEY, ENABLED)",
            "Cliente",
        ),
        ("DAT_PEDIDO", "VARCHAR2", 10, None, "Y", "NO", 50, 300, None, None),
        ("QTD_ITEM", "NUMBER", 22, -2, "Y", "NO", 0, -1, None, "Itens"),
        (
            "COD_EXTERNO",
            "VARCHAR2",
            100,
            None,
            "N",
            "NO",
            0,
            1000,
            "UQ_EXTERNO (UNIQUE, ENABLED)",
            "Externo",
        ),
    ],
    (HISTORY_TABLE, 0, "Trilha"): [
        (LONG_COLUMN, "CLOB", 4000, None, "Y", "NO", 0, 0, None, "Origem"),
        ("VLR_TOTAL", "VARCHAR2", 20, None, "Y", "NO", 0, 0, None, "Total"),
        ("TXT_NOTA", "VARCHAR2", 200, None, "Y", "NO", 0, 0, None, "Nota"),
    ],
}


def build_shop_dictionary_lines(owner: str = "LOJA") -> list[dict]:
    return [
        {
            "owner": owner,
            "table_name": table,
            "num_rows": num_rows,
            "tab_comments": comment,
            **dict(zip(_FIELDS, column)),
        }
        for (table, num_rows, comment), columns in _TABLES.items()
        for column in columns
    ]
