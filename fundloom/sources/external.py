"""Full-table extraction from external sources: TSV dumps or a JDBC database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    size,
    split,
    transform,
    when,
)

from fundloom.schemas import TableSpec

# Standard database text dump format: tab-separated fields, \N for null, and the escapes below.
_NULL_MARKER = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
_BACKSLASH = "\\"


class Source(Protocol):
    """Interface for sources that read a table with its declared schema."""

    def read(self, spec: TableSpec) -> DataFrame: ...


def extract_table(
    source: Source, spec: TableSpec, date_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a full table, casting ``date_columns`` to dates regardless of their type in ``spec``."""
    if unknown_columns := set(date_columns) - set(spec.columns):
        raise ValueError(
            f"{spec.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    return source.read(
        replace(spec, columns={**spec.columns, **dict.fromkeys(date_columns, "date")})
    )


@dataclass(frozen=True)
class TsvSource:
    """A directory containing one TSV dump per table.

    Newlines inside values are escaped, so large dumps are splittable across tasks, unlike quoted
    multiline CSV. Nulls and empty strings remain distinct. A malformed line fails the read.
    """

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec) -> DataFrame:
        lines_df = self.spark.read.text(f"{self.folder}/{spec.name}", lineSep="\n")
        fields = split("value", "\t")
        error_message = concat(
            lit(f"a line of {spec.name} lacks {len(spec.columns)} fields: "), "value"
        )
        validated_fields = when(size(fields) == len(spec.columns), fields).otherwise(
            raise_error(error_message)
        )
        return lines_df.select(validated_fields.alias("fields")).select(
            [
                _parse_field(get("fields", i), dtype).alias(name)
                for i, (name, dtype) in enumerate(spec.columns.items())
            ]
        )

    def write(self, spec: TableSpec, df: DataFrame) -> None:
        """Write a table as TSV. An existing dump is never overwritten."""
        fields = (
            _serialize_field(col(name), dtype) for name, dtype in spec.columns.items()
        )
        df.select(concat_ws("\t", *fields)).write.text(
            f"{self.folder}/{spec.name}", lineSep="\n"
        )


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC database source. ``properties`` holds connection properties such as user and password."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table in parallel, partitioned into one date range per connection."""
        options = {
            **self.properties,
            "url": self.url,
            "dbtable": self.table_names.get(spec.name, spec.name),
        }
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **options}
        if spec.date_column:
            options |= self._date_ranges(options, spec.date_column)
        return self._load(options).select(
            [col(name).cast(dtype) for name, dtype in spec.columns.items()]
        )

    def _date_ranges(self, options: dict[str, str], column: str) -> dict[str, str]:
        bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {options['dbtable']}) bounds"
        lower_bound, upper_bound = self._load(
            options | {"dbtable": bounds_query}
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }

    def _load(self, options: dict[str, str]) -> DataFrame:
        return self.spark.read.load(format="jdbc", **options)


def _serialize_field(value: Column, dtype: str) -> Column:
    text = value.cast("string")
    if dtype == "string":
        for character, escape in {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES}.items():
            text = F.replace(text, lit(character), lit(escape))
    return coalesce(text, lit(_NULL_MARKER))


def _parse_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        # Split on escaped backslashes first, so every remaining backslash starts another escape sequence.
        unescaped = array_join(transform(split(text, r"\\\\"), _unescape), _BACKSLASH)
        value = when(text.contains(_BACKSLASH), unescaped).otherwise(text)
    else:
        value = coalesce(
            text.try_cast(dtype), raise_error(concat(lit(f"not a {dtype}: "), text))
        )
    return when(text != _NULL_MARKER, value)


def _unescape(piece: Column) -> Column:
    for character, escape in _ESCAPES.items():
        piece = F.replace(piece, lit(escape), lit(character))
    return piece
