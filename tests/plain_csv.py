"""Reference CSV reader that parses directory trees file by file with ``csv``, used to verify the Spark readers."""

import csv
import io
import re
from collections.abc import Mapping
from dataclasses import dataclass

from crivo.operators.catalog import DICTIONARY_COLUMNS, REQUIRED_COLUMNS

BARE_CR_PLACEHOLDER = chr(0xE000)


@dataclass
class ParsedFile:
    encoding: str
    delimiter: str
    header: list[str]
    malformed: bool
    records: list[list[str]]

    def field(self, record: list[str], name: str) -> str | None:
        index = self.header.index(name) if name in self.header else len(record)
        return (record[index] or None) if index < len(record) else None


def parse(content: bytes) -> ParsedFile:
    for encoding in ("utf-8-sig", "cp1252", "latin1"):
        try:
            text = content.decode(encoding)
            break
        except UnicodeDecodeError:
            continue
    delimiter = max(",;\t|", key=text.partition("\n")[0].count)
    # Mask bare CRs, which csv treats as line endings. The END sentinel detects an unclosed quote:
    # it is then parsed as part of the quoted field instead of as its own row.
    masked_text = re.sub("\r(?!\n)", BARE_CR_PLACEHOLDER, text) + "\nEND"
    reader = csv.reader(io.StringIO(masked_text, newline=""), delimiter=delimiter)
    rows = [
        [field.replace(BARE_CR_PLACEHOLDER, "\r") for field in row]
        for row in reader
        if row
    ]
    has_unclosed_quote = rows[-1] != ["END"]
    if has_unclosed_quote:
        rows[-1][-1] = rows[-1][-1].removesuffix("\nEND")
    else:
        rows.pop()
    header = [name.strip().upper() for name in rows[0]] if rows else []
    malformed = has_unclosed_quote or any(len(row) > len(header) for row in rows)
    return ParsedFile(
        encoding.removesuffix("-sig"), delimiter, header, malformed, rows[1:]
    )


def detect_dialects(files: Mapping[str, bytes]) -> list[dict]:
    parsed_files = {
        path: parse(content)
        for path, content in files.items()
        if path.lower().endswith(".csv")
    }
    return [
        {
            **vars(file),
            "file_path": path,
            "records": None if file.malformed else len(file.records),
        }
        for path, file in parsed_files.items()
    ]


def get_dictionary_statuses(files: Mapping[str, bytes]) -> list[dict]:
    matches = {
        path: re.fullmatch(
            r"metadados_(.+)\.csv", path.rpartition("/")[2], re.IGNORECASE
        )
        for path in files
    }
    schema_by_path = {
        path: _sanitize_name(match[1]).lower()
        for path, match in matches.items()
        if match
    }
    last_path_by_schema = {
        schema: path for path, schema in sorted(schema_by_path.items())
    }
    statuses = []
    for path, content in files.items():
        missing = []
        if path not in schema_by_path:
            status = "IGNORED"
        elif last_path_by_schema[schema_by_path[path]] != path:
            status = "SUPERSEDED"
        elif (file := parse(content)).malformed:
            status = "MALFORMED"
        else:
            missing = [
                name.upper()
                for name in REQUIRED_COLUMNS
                if name.upper() not in file.header
            ]
            status = "MISSING_COLUMNS" if missing else "ACCEPTED"
        statuses.append(
            dict(
                file_path=path,
                schema_name=schema_by_path.get(path),
                status=status,
                missing_columns=missing,
            )
        )
    return statuses


def parse_dictionary_lines(files: Mapping[str, bytes]) -> list[dict]:
    accepted_files = {
        entry["schema_name"]: parse(files[entry["file_path"]])
        for entry in get_dictionary_statuses(files)
        if entry["status"] == "ACCEPTED"
    }
    return [
        {"line_no": line_no, "schema_name": schema}
        | {name: file.field(record, name.upper()) for name in DICTIONARY_COLUMNS}
        for schema, file in accepted_files.items()
        for line_no, record in enumerate(file.records, start=1)
    ]


def parse_sample_cells(files: Mapping[str, bytes]) -> list[dict]:
    last_file_by_table = {}
    for path in sorted(files):
        *folders, name = path.upper().split("/")
        if folders and name.endswith(".CSV") and not name.startswith("METADADOS_"):
            stem = re.sub("^(SAMPLES?|AMOSTRA|DADOS|DATA)_", "", name[:-4])
            last_file_by_table[
                _sanitize_name(folders[-1]).lower(), _sanitize_name(stem)
            ] = parse(files[path])
    return [
        dict(
            schema_name=schema,
            table_name=table,
            record_no=row_no,
            column_name=name,
            cell_text=file.field(row, name),
        )
        for (schema, table), file in last_file_by_table.items()
        if schema and table and not file.malformed
        for row_no, row in enumerate(file.records, start=1)
        for name in set(file.header)
    ]


def _sanitize_name(name: str) -> str:
    return re.sub("[^0-9A-Za-z_]+", "_", name).strip("_")
