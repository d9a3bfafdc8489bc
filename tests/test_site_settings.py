"""Test site-specific conventions, from the job file to the written report and context."""

import pytest

from crivo.errors import AuditInputError
from crivo.operators.catalog import EXTRAS
from crivo.plans.job_file import JobFile
from crivo.runtime.frames import local_frame

DICTIONARY_CSV = """\
OWNER,TABLE_NAME,COLUMN_NAME,DATA_TYPE,DATA_LENGTH,CONSTRAINTS,OBSOLETO,AREA,NUM_ROWS,NULLABLE,DEFAULT_ON_NULL
A,LOG,CODIGO,NUMBER,22,PK_LOG (PRIMARY KEY),S,fiscal
A,LOG,DSC_E-Mail,VARCHAR2,200
A,LOG,NUM_CPF,VARCHAR2,14
A,LOG,NUM_CEP,VARCHAR2,9
A,LOG,NUM_TELEFONE,NUMBER,22
A,LOG,DSC_TELEFONE,VARCHAR2,4000
"""


@pytest.mark.parametrize(
    ("entries", "complaint"),
    [
        ([], "JSON object for the job file"),
        ({"rules": "strict"}, "JSON object for the rule settings"),
        ({"rules": {"length_conventions": ["CPF"]}}, "JSON object for a length rule"),
        (
            {"rules": {"length_conventions": [{"lengths": [11]}]}},
            "Missing entries in a length rule: token",
        ),
    ],
)
def test_malformed_settings_raise_descriptive_errors(spark, entries, complaint):
    with pytest.raises(AuditInputError, match=complaint):
        JobFile(spark, entries).options()
