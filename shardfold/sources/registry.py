"""The archive registry and the load manifest: small control tables read by every job."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field values that mean "absent" in the manifest.
ABSENT = ("", "null")


def registry_pairs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct ``(schema_name, table_name)`` pairs from raw registry lines.

    Each line is trimmed and split at runs of tabs, spaces and commas; the first field is the
    schema and the second the table, later fields are ignored, lines with fewer than two fields
    (such as empty lines) are skipped. Names keep their case.
    """
    fields = F.filter(F.split(F.trim(F.col(line_col)), r"[\s,]+"), lambda f: f != F.lit(""))
    parsed = lines.select(fields.alias("f")).where(F.size("f") >= 2)
    return parsed.select(F.col("f")[0].alias("schema_name"), F.col("f")[1].alias("table_name")).distinct()


def _absent(value: str | None) -> bool:
    return value is None or value.strip().lower() in ABSENT


def _field(value: str | None) -> str | None:
    return None if _absent(value) else value.strip()


@dataclass(frozen=True)
class TableSpec:
    """One manifest entry: how to pull and cleanse one logical table."""

    name: str
    keys: tuple[str, ...] = ()
    version_col: str | None = None
    mode: str = "3"
    slice_col: str | None = None
    lower_bound: str | None = None
    upper_bound: str | None = None

    @property
    def sliced(self) -> bool:
        return self.slice_col is not None

    def bounds(self) -> tuple[dt.date, dt.date]:
        return parse_bound(self.lower_bound), parse_bound(self.upper_bound)

    @classmethod
    def from_row(cls, row) -> "TableSpec":
        d = row.asDict()
        keys = _field(d.get("key_cols"))
        return cls(
            name=d["name"].strip(),
            keys=tuple(k.strip() for k in keys.split(":") if k.strip()) if keys else (),
            version_col=_field(d.get("version_col")),
            mode=(d.get("mode") or "3").strip() or "3",
            slice_col=_field(d.get("slice_col")),
            lower_bound=_field(d.get("lower_bound")),
            upper_bound=_field(d.get("upper_bound")),
        )


def parse_bound(text: str | None) -> dt.date:
    """A ``yyyy/MM/dd`` manifest bound."""
    if text is None:
        raise ValueError("missing slice bound")
    if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", text.strip()):
        raise ValueError(f"bound {text!r} is not yyyy/MM/dd")
    return dt.date(*map(int, text.strip().split("/")))


def read_manifest(manifest: DataFrame) -> list[TableSpec]:
    """The manifest entries, in manifest order.

    The manifest is job configuration (one row per table to load), so it is brought to the
    driver to plan one set of Spark jobs per entry; table data never is.
    """
    return [TableSpec.from_row(r) for r in manifest.collect()]
