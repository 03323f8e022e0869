"""Storage formats for tables and channels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

FILE_FORMAT_NAMES = ("parquet", "orc", "json", "avro", "csv", "xml", "text")


@dataclass(frozen=True)
class DataFormat:
    """A Spark data source with its options: a file format, or a connector such as ``jdbc`` or ``kafka``.

    ``{table}`` in an option value is a placeholder for the table name, e.g. ``{"collection": "{table}"}``.
    Files are always written to the job's output folder, so the ``path`` option is not supported.
    """

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if "path" in map(str.lower, self.options):
            raise ValueError(
                "the output folder decides where files go; a path option is not supported"
            )

    @property
    def is_files(self) -> bool:
        return self.name.lower() in FILE_FORMAT_NAMES

    def options_for(self, table_name: str) -> dict[str, str]:
        return {
            name: str(value).replace("{table}", table_name)
            for name, value in self.options.items()
        }
