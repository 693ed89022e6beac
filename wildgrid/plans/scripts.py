"""Run multi-statement user SQL scripts against the raw layers, with the spatial SQL functions registered."""

import re
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wildgrid.functions.sql import spatial_sql
from wildgrid.sources.catalog import workspace_database
from wildgrid.sources.tables import read_table
from wildgrid.sources.workspace import Workspace

AUDIT_SCRIPT = Path(__file__).with_name("index_audit.sql").read_text()

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_STATEMENT_PATTERN = re.compile(
    rf"""(?:{_COMMENT_PATTERN}|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|[^;])+""",
    re.DOTALL,
)


class ScriptError(RuntimeError):
    """Raised when a statement fails. Earlier statements are not rolled back, and later ones are not run."""

    def __init__(self, number: int, statement: str, cause: Exception):
        super().__init__(
            f"statement {number} failed: {str(cause).strip().splitlines()[0]}\n{statement}"
        )
        self.number = number
        self.statement = statement


def index_audit_script(
    spark: SparkSession,
    data_dir: str,
    script: str = AUDIT_SCRIPT,
    database: str | None = None,
) -> DataFrame:
    """Run a script that indexes both raw layers by grid cell and reconciles every input row, valid or invalid."""
    return run_sql_script(spark, data_dir, script, "index_audit", database)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping blank and comment-only statements."""
    matches = _STATEMENT_PATTERN.findall(script)
    return [
        text.strip()
        for text in matches
        if re.sub(_COMMENT_PATTERN, "", text, flags=re.DOTALL).strip()
    ]


def run_sql_script(
    spark: SparkSession,
    data_dir: str,
    script: str,
    output_name: str,
    database: str | None = None,
) -> DataFrame:
    """Run a script's statements in order and write the last one's result to the workspace as ``output_name``.

    ``species_ranges`` and ``protected_areas`` are available as temporary views. Tables are created in ``database``,
    which defaults to the workspace database. The script runs in a separate session, so neither its settings nor the
    spatial SQL functions leak into the caller's session.
    """
    workspace = Workspace.for_input(spark, data_dir)
    statements = split_statements(script)
    if not statements:
        raise ValueError("the script has no statement")
    with spatial_sql(spark) as session:
        for table in ("species_ranges", "protected_areas"):
            read_table(session, data_dir, table).createOrReplaceTempView(table)
        session.catalog.setCurrentDatabase(
            database or workspace_database(session, workspace)
        )
        for number, statement in enumerate(statements, 1):
            try:
                result = session.sql(statement)
                if number == len(statements):
                    workspace.replace(output_name, result)
                elif not result.isLocal():
                    result.write.save(format="noop", mode="append")
            except (PySparkException, Py4JJavaError) as exc:
                raise ScriptError(number, statement, exc) from exc
    return workspace.read(output_name)
