"""Parse JSON job files that configure an audit's inputs and options. See the README for the supported entries."""

from collections.abc import Callable, Mapping
from dataclasses import fields
from os.path import expandvars
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crivo.errors import AuditInputError
from crivo.functions.formats import STANDARD_FORMATS, ValueFormat
from crivo.operators.candidates import SampleQuery
from crivo.operators.drafts import draft_comments
from crivo.operators.rules import Rule
from crivo.plans.comment_generation import CommentGeneration
from crivo.plans.model_audit import Replies
from crivo.plans.options import AuditOptions
from crivo.settings import RuleSettings, normalize_settings
from crivo.sources.chat_model import ChatModel
from crivo.sources.database import DatabaseTables
from crivo.sources.dictionaries import (
    DictionaryFiles,
    DictionaryFolder,
    DictionarySource,
    ProfiledTables,
    UnifiedExport,
)
from crivo.sources.file_sets import FileSet, FilesInFolder, FilesInTable
from crivo.sources.sample_files import SampleFiles
from crivo.sources.samples import FetchedRows, SampleSource, StoredTables

_INPUTS = ("dictionary", "samples", "namespaces", "comments", "output")


class JobFile:
    """The parsed ``entries`` of a job file. ``${NAME}`` in paths and table names is substituted from ``variables``."""

    def __init__(
        self,
        spark: SparkSession,
        entries: Any,
        variables: Mapping[str, str] | None = None,
    ):
        allowed_keys = [*_INPUTS, *(field.name for field in fields(AuditOptions))]
        self.spark = spark
        self.entries = normalize_settings(entries, allowed_keys, "the job file")
        self.places = variables or {}

    def output(self) -> str:
        return self._path(self._required("output"))

    def options(self) -> AuditOptions:
        parsers = {
            "rules": RuleSettings.from_mapping,
            "site_rules": lambda rules: tuple(Rule(**rule) for rule in rules),
            "formats": lambda formats: (
                *(ValueFormat(**spec) for spec in formats),
                *STANDARD_FORMATS,
            ),
            "exclusions": lambda entry: (
                self._read(entry) if isinstance(entry, str) else tuple(entry)
            ),
            "irregular_plurals": lambda entry: (
                self._read(entry) if isinstance(entry, str) else entry
            ),
            "drop_columns": tuple,
        }
        overrides = {
            name: value for name, value in self.entries.items() if name not in _INPUTS
        }
        return AuditOptions(
            **{
                **overrides,
                **{
                    name: parsers[name](overrides[name])
                    for name in overrides
                    if name in parsers
                },
            }
        )

    def dictionary(self) -> DictionarySource:
        return self._one_of(
            "dictionary",
            folder=lambda path: DictionaryFolder(self._path(path)),
            export=lambda table: UnifiedExport(self._read(table)),
            files=lambda table: DictionaryFiles(self._read(table)),
            profile=lambda entry: self._profiled_tables(**entry),
        )

    def samples(self) -> SampleSource:
        return self._one_of(
            "samples",
            folder=lambda path: SampleFiles.from_folder(self.spark, self._path(path)),
            files=lambda table: SampleFiles.from_table(self._read(table)),
            rows=lambda table: FetchedRows(self._read(table)),
            tables=self._stored_tables,
            database=lambda entry: self._database(**entry),
        )

    def sample_file_set(self) -> FileSet:
        return self._one_of(
            "samples",
            folder=lambda path: FilesInFolder(self.spark, self._path(path)),
            files=lambda table: FilesInTable(self._read(table)),
        )

    def namespaces(self) -> str | list[str]:
        return self._required("namespaces")

    def replies(self) -> Replies:
        if "comments" not in self.entries:
            return None
        return self._one_of(
            "comments",
            replies=self._read,
            drafts=lambda enabled: draft_comments if enabled else None,
            chat=lambda entry: self._generation(**entry),
        )

    def _required(self, name: str) -> Any:
        if name not in self.entries:
            raise AuditInputError(f"The job file lacks the entry {name!r}")
        return self.entries[name]

    def _one_of(self, name: str, **factories: Callable[[Any], Any]) -> Any:
        entry = normalize_settings(
            self._required(name), factories, f"the entry {name!r}"
        )
        if len(entry) != 1:
            raise AuditInputError(
                f"The entry {name!r} must hold exactly one of: {', '.join(factories)}"
            )
        ((kind, value),) = entry.items()
        return factories[kind](value)

    def _path(self, path: str) -> str:
        return Template(path).safe_substitute(self.places)

    def _read(self, table: str) -> DataFrame:
        """Read ``table`` as a Parquet path if it contains a slash, otherwise as a table in the session catalog."""
        table = self._path(table)
        return (
            self.spark.read.parquet(table) if "/" in table else self.spark.table(table)
        )

    def _profiled_tables(
        self,
        owner: str,
        tables: Mapping[str, str],
        constraints: Mapping[str, Mapping[str, str]] | None = None,
        approximate: bool = False,
    ) -> ProfiledTables:
        flat_constraints = {
            (table, name): spec
            for table, specs in (constraints or {}).items()
            for name, spec in specs.items()
        }
        return ProfiledTables(
            owner,
            {name: self._read(table) for name, table in tables.items()},
            flat_constraints,
            approximate,
        )

    def _stored_tables(self, schemas: Mapping[str, Mapping[str, str]]) -> StoredTables:
        return StoredTables(
            {
                (schema, name): self._read(table)
                for schema, tables in schemas.items()
                for name, table in tables.items()
            }
        )

    @staticmethod
    def _database(
        url: str, options: Mapping[str, str] | None = None, **query_options
    ) -> DatabaseTables:
        expanded_options = {
            key: expandvars(str(value)) for key, value in (options or {}).items()
        }
        return DatabaseTables(url, SampleQuery(**query_options), expanded_options)

    @staticmethod
    def _generation(cache: str, **entry) -> Replies:
        generation_options = {
            name: entry.pop(name)
            for name in ("parallelism", "retry_failures", "instalments")
            if name in entry
        }
        model = ChatModel(**entry)
        return model.unavailable_reason or CommentGeneration(
            cache, model, **generation_options
        )
