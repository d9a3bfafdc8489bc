"""Tax office configuration: stored tables, expected column formats and site-specific conventions."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from crivo.functions import formats
from crivo.functions.formats import ValueFormat
from crivo.operators.conformity import ColumnCheck
from crivo.operators.rules import Rule
from crivo.settings import DEFAULT_SETTINGS, RuleSettings

SCHEMA = "tributario"
TAXPAYERS, INVOICES, TOWNS = STORED_TABLES = (
    "contribuinte",
    "nota_fiscal",
    "municipio",
)

TAXPAYER_KEY = "cod_contribuinte"
INVOICE_KEY = "seq_nota"
INVOICE_SCHEMA = (
    "seq_nota bigint, cod_contribuinte bigint, num_cnpj_emitente string, num_cpf_destinatario string, "
    "nom_destinatario string, dsc_email_destinatario string, num_cep_entrega string, num_placa string, "
    "cod_municipio bigint, dsc_produto string, vlr_total decimal(15,2), dat_vencimento string, "
    "dat_emissao timestamp_ntz, dat_recepcao timestamp_ntz, txt_complemento string"
)

# Format checks for taxpayer identifiers and for invoice fields entered by the issuer.
TAXPAYER_IDENTIFIERS = (
    ColumnCheck("num_cpf", formats.CPF),
    ColumnCheck("num_cnpj", formats.CNPJ),
    ColumnCheck("dsc_email", formats.EMAIL),
)
INVOICE_CHECKS = (
    ColumnCheck("num_cnpj_emitente", formats.CNPJ),
    ColumnCheck("num_cpf_destinatario", formats.CPF),
    ColumnCheck("dsc_email_destinatario", formats.EMAIL),
    ColumnCheck("num_cep_entrega", formats.CEP),
    ColumnCheck("dat_vencimento", formats.DATE),
)
FORMAT_CHECKS = {
    TAXPAYERS: (
        *TAXPAYER_IDENTIFIERS,
        ColumnCheck("num_cep", formats.CEP),
        ColumnCheck("num_telefone", formats.LANDLINE),
        ColumnCheck("num_celular", formats.MOBILE),
        ColumnCheck("dat_nascimento", formats.DATE),
        ColumnCheck("dat_cadastro", formats.DATE),
    ),
    INVOICES: (*INVOICE_CHECKS, ColumnCheck("dat_emissao", formats.DATE)),
    TOWNS: (
        ColumnCheck("num_cep_sede", formats.CEP),
        ColumnCheck("dat_instalacao", formats.DATE),
    ),
}
DESCRIPTIVE_COLUMNS = {
    TAXPAYERS: (
        "nom_contribuinte",
        "dsc_email",
        "dsc_logradouro",
        "nom_bairro",
        "txt_observacao",
    ),
    INVOICES: (
        "nom_destinatario",
        "dsc_email_destinatario",
        "dsc_produto",
        "txt_complemento",
    ),
}

SITE_FORMATS = (
    ValueFormat("PLACA", ("PLACA",), "[A-Z]{3}-?[0-9][A-Z0-9][0-9]{2}"),
    ValueFormat("UF", ("UF",), "[A-Z]{2}"),
    ValueFormat("PROTOCOLO", ("PROTOCOLO",), "[0-9]{4}/[0-9]{6}"),
)
SITE_RULES = (
    Rule(
        "SITE001",
        "Length missing",
        "upper(data_type) IN ('CHAR', 'NCHAR', 'VARCHAR2', 'NVARCHAR2', 'RAW') AND data_length <= 0",
    ),
    Rule("SITE002", "More nulls than rows", "num_nulls > num_rows"),
    Rule("SITE003", "More distinct values than rows", "num_distinct > num_rows"),
    Rule("SITE004", "Nulls in a required column", "NOT nullable AND num_nulls > 0"),
    Rule("SITE005", "Disabled constraint", "contains(upper(constraints), 'DISABLED')"),
)
SITE_SETTINGS = RuleSettings(
    max_table_name_length=24,
    max_column_name_length=24,
    column_prefixes=(*DEFAULT_SETTINGS.column_prefixes, "FLG_", "IND_", "SIG_"),
    plural_exceptions=(),
    unique_key_pattern="UK_",
    unique_key_template="UK_{}",
    identifier_tokens=tuple(
        token
        for token in DEFAULT_SETTINGS.identifier_tokens
        if token not in ("EMAIL", "CEP")
    ),
    max_code_length=100,
    length_conventions=tuple(
        (
            replace(convention, lengths=(*convention.lengths, 20))
            if convention.token == "CPF"
            else convention
        )
        for convention in DEFAULT_SETTINGS.length_conventions
    ),
)

# Unused extra columns in the branch offices' data dictionaries.
UNUSED_COLUMNS = ("NUM_BUCKETS", "OBSOLETO")

# Tables with no data dictionary entry. The first column is the primary key, except for those in KEYLESS_TABLES.
UNCATALOGED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)
KEYLESS_TABLES = ("lineitem", "events", "conversations")


def get_primary_keys(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return the primary key column of each uncataloged table that has one."""
    return {
        name: table.columns[0]
        for name, table in tables.items()
        if name not in KEYLESS_TABLES
    }
