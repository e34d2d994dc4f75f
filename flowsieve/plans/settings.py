"""Configuration for the refresh pipeline."""

import tomllib
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from flowsieve.operators.cleaning import FLOATING_TYPES
from flowsieve.operators.reports import TOP_ROWS
from flowsieve.schema import EXPORT_SCHEMA, HEADER_ROLES, ID_HEADERS, ColumnRoles
from flowsieve.sources.csv_files import PLAIN_CSV, CsvDialect
from flowsieve.sources.layers import FORMAT_OPTIONS

INPUT_FORMATS = ("csv", *FORMAT_OPTIONS)


@dataclass(frozen=True)
class RefreshSettings:
    """Refresh settings. Paths may be any Hadoop URI; a standalone stage needs only its input and output paths.

    ``input_schema`` applies to the input and, excluding the dropped columns, to externally written layers.
    ``None`` infers it from all rows, so every value matches its type. For CSV, a ``sampling_ratio`` below 1 speeds up
    inference, and ``type_tolerance`` is the fraction of unparseable values allowed in a typed column. A resulting
    type mismatch fails the run, unless ``rejects_path`` specifies a table for rejected values.
    """

    input_path: str | None = None
    bronze_path: str | None = None
    silver_path: str | None = None
    gold_path: str | None = None

    input_format: str = "csv"
    input_schema: StructType | None = None
    sampling_ratio: float = 1
    type_tolerance: float = 0
    rejects_path: str | None = None
    csv: CsvDialect = PLAIN_CSV

    drop_columns: tuple[str, ...] = ID_HEADERS
    clean_types: tuple[str, ...] = FLOATING_TYPES
    roles: ColumnRoles = HEADER_ROLES
    top_rows: int = TOP_ROWS

    layer_format: str = "json"
    gold_format: str = "json"

    def __post_init__(self) -> None:
        choices = {
            "input_format": INPUT_FORMATS,
            "layer_format": FORMAT_OPTIONS,
            "gold_format": FORMAT_OPTIONS,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of: {', '.join(allowed)}")

    @classmethod
    def under(cls, root: str, **overrides) -> "RefreshSettings":
        """Create settings with layer paths defaulting to ``bronze``, ``silver`` and ``gold`` under ``root``."""
        return cls(
            **{
                f"{layer}_path": f"{root}/{layer}"
                for layer in ("bronze", "silver", "gold")
            }
            | overrides
        )

    @classmethod
    def from_toml(cls, text: str) -> "RefreshSettings":
        """Parse settings from TOML whose keys are the field names, with tables for ``roles`` and ``csv``."""
        config = tomllib.loads(text)
        parsers = {
            "roles": lambda roles: replace(HEADER_ROLES, **roles),
            "csv": lambda dialect: CsvDialect(**dialect),
            "input_schema": parse_schema,
            "drop_columns": tuple,
            "clean_types": tuple,
        }
        try:
            return cls(
                **{
                    name: parsers[name](value) if name in parsers else value
                    for name, value in config.items()
                }
            )
        except TypeError as error:
            raise ValueError(f"invalid settings: {error}") from error

    @property
    def layer_schema(self) -> StructType | None:
        """The bronze and silver schema, or ``None`` if no input schema is declared."""
        if self.input_schema is None:
            return None
        return StructType(
            [
                field
                for field in self.input_schema
                if field.name not in self.drop_columns
            ]
        )

    def paths(self, *names: str) -> list[str]:
        """Return the named paths, raising ``ValueError`` if any is unset."""
        missing = [name for name in names if not getattr(self, name)]
        if missing:
            raise ValueError(f"settings lack: {', '.join(missing)}")
        return [getattr(self, name) for name in names]


def parse_schema(text: str) -> StructType | None:
    """Parse a DDL column list or a preset: ``standard`` (the 22-column flow export) or ``infer`` (``None``)."""
    presets = {"standard": EXPORT_SCHEMA, "infer": None}
    return presets[text] if text in presets else StructType.fromDDL(text)
