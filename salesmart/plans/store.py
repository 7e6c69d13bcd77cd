"""Storing results as described tables.

A table is replaced by writing the new rows to a fresh version folder first
and only then making it the current one.  If the write fails (a bad
value, a division by zero, a lost job) the table still has its old
version, so readers never see a half-written or empty table.  Version folders
are never deleted here; prune old versions with your storage retention.

Which version is current stands in small pointer files beside the tables.  One file names the
versions and descriptions of all tables that a job replaces; it appears at once or
not at all, so rows and descriptions of all these tables change together.  A later process finds
a table by the storage folder and its name, without a metastore (:func:`read_stored`).

Tables of a database are catalog tables as well, stored in the database's folder.  When the columns
are unchanged their entry moves by a single ``SET LOCATION``; a change of columns drops
and recreates it, so run one writer per table at a time.  After a crash between
pointer file and catalog, or in a session with an empty catalog, :func:`attach_tables`
brings the entries up to date.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTERS = "_versoes_atuais"
POINTER_ROWS = "tabela string, pasta string, descricao string, particoes array<string>, ordem long"


def _qualified(spark: SparkSession, table: str, database: str | None) -> tuple[str, str]:
    db = database or spark.catalog.currentDatabase()
    return db, f"`{db}`.`{table}`"


def database_folder(spark: SparkSession, database: str | None = None) -> str:
    """The storage folder of a database's tables."""
    return spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri.rstrip("/")


def _new_version_path(storage: str, table: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{storage}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"


def _exists(spark: SparkSession, db: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{db}.{table}")


def _partition_columns(spark: SparkSession, db: str, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(f"{db}.{table}") if c.isPartition]


@dataclass(frozen=True)
class Version:
    """Rows written for a table that does not show them yet."""

    rows: DataFrame
    storage: str
    path: str
    table: str
    description: str | None
    database: str | None
    partition_by: list[str] | None


def write_version(
    df: DataFrame, table: str, description: str | None = None, database: str | None = None,
    partition_by: list[str] | None = None, storage: str | None = None,
) -> Version:
    """Write the rows of ``df`` as a new version of ``table``, leaving the table as it is until :func:`publish`.

    With ``storage`` the table lives in that folder only and gets no catalog entry.
    """
    spark = df.sparkSession
    if storage is None:
        database = database or spark.catalog.currentDatabase()
        storage = database_folder(spark, database)
    storage = storage.rstrip("/")
    path = _new_version_path(storage, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return Version(spark.read.parquet(path), storage, path, table, description, database, partition_by)


def _pointers(spark: SparkSession, storage: str) -> DataFrame:
    """All pointer rows of a storage folder, also those replaced since."""
    try:
        return spark.read.schema(POINTER_ROWS).parquet(f"{storage.rstrip('/')}/{POINTERS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], POINTER_ROWS)


def _current(spark: SparkSession, storage: str) -> DataFrame:
    """One row per table: its newest pointer."""
    newest = F.max(F.struct("ordem", "pasta", "descricao", "particoes")).alias("p")
    return _pointers(spark, storage).groupBy("tabela").agg(newest).select("tabela", "p.*")


def _point_catalog(version: Version) -> DataFrame:
    """Move the catalog entry of the version's table to its rows and description."""
    spark, path, table, partition_by = version.rows.sparkSession, version.path, version.table, version.partition_by
    db, name = _qualified(spark, table, version.database)
    if _exists(spark, db, table):
        current = spark.catalog.getTable(f"{db}.{table}")
        if current.tableType != "EXTERNAL":
            raise RuntimeError(f"{db}.{table} is a {current.tableType} table not managed by store_table")
        same_layout = _partition_columns(spark, db, table) == list(partition_by or [])
        if same_layout and spark.table(name).schema == version.rows.schema:
            # Same columns: one catalog call moves the table to the new version.
            spark.sql(f"ALTER TABLE {name} SET LOCATION :path", args={"path": path})
        else:
            spark.sql(f"DROP TABLE {name}")
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION :path", args={"path": path})
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION :path", args={"path": path})
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    if version.description is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS :description", args={"description": version.description})
    return spark.table(name)


def publish_all(versions: Sequence[Version]) -> list[DataFrame]:
    """Make ``versions`` of one storage folder the current ones in one step; return the stored tables."""
    spark, storage = versions[0].rows.sparkSession, versions[0].storage
    if any(v.storage != storage for v in versions):
        raise ValueError("tables that change together need the same storage folder")
    last = _pointers(spark, storage).agg(F.max("ordem")).first()[0] or 0
    rows = [(v.table, v.path.removeprefix(storage + "/"), v.description, v.partition_by, last + 1) for v in versions]
    # A single file: its rows appear together.
    pointer = f"{storage}/{POINTERS}/publicacao={uuid.uuid4().hex}"  # a folder of its own, as other jobs may publish now
    spark.createDataFrame(rows, POINTER_ROWS).coalesce(1).write.mode("errorifexists").parquet(pointer)
    return [v.rows if v.database is None else _point_catalog(v) for v in versions]


def publish(version: Version) -> DataFrame:
    """Make the version its table's current one, with its description; return the stored table."""
    return publish_all([version])[0]


def store_table(
    df: DataFrame, table: str, description: str | None = None, database: str | None = None,
    partition_by: list[str] | None = None, storage: str | None = None,
) -> DataFrame:
    """Replace ``table`` with the rows of ``df`` and set its description; return the stored table.

    With ``partition_by`` the version is written in one folder per value of
    those columns, so filters on them read only the matching folders.  With ``storage`` the
    table lives in that folder only and gets no catalog entry.
    """
    return publish(write_version(df, table, description, database, partition_by, storage))


def _stored_version(spark: SparkSession, storage: str, table: str):
    found = _current(spark, storage).where(F.col("tabela") == table).first()
    if found is None:
        raise LookupError(f"no table {table} in {storage}")
    return found


def read_stored(spark: SparkSession, storage: str, table: str) -> DataFrame:
    """Every row and column of a table that any process stored under ``storage``.

    The result keeps showing the version that was current at the call.
    """
    return spark.read.parquet(f"{storage.rstrip('/')}/{_stored_version(spark, storage, table).pasta}")


def stored_description(spark: SparkSession, storage: str, table: str) -> str | None:
    """The description stored with the current rows of a table under ``storage``."""
    return _stored_version(spark, storage, table).descricao


def attach_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Point the catalog entries of a database at the current versions in its folder; return the tables' names."""
    database = database or spark.catalog.currentDatabase()
    storage, names = database_folder(spark, database), []
    for row in _current(spark, storage).toLocalIterator():
        path = f"{storage}/{row.pasta}"
        _point_catalog(Version(spark.read.parquet(path), storage, path, row.tabela, row.descricao, database, row.particoes))
        names.append(row.tabela)
    return sorted(names)


def append_table(df: DataFrame, table: str, database: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` to ``table`` (created on first use); return the stored table.

    Columns are matched by name.  The append is one Spark write job; while it
    commits, readers may see some of its files before the others.
    """
    spark = df.sparkSession
    db, name = _qualified(spark, table, database)
    if not _exists(spark, db, table):
        return store_table(df, table, database=db, partition_by=partition_by)
    df.select(*spark.table(name).columns).write.mode("append").insertInto(name)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


PART = "lote_carga"


def add_part(spark: SparkSession, table: str, part: str, folder: str, database: str | None = None) -> None:
    """Show the rows stored in ``folder`` as the ``part`` of ``table`` with this name, unless it has one already.

    Parts are partitions of the catalog table, so the rows of a part appear at once and adding
    it again changes nothing.  A table that was stored whole keeps its rows as its first part.
    """
    db, name = _qualified(spark, table, database)
    quoted = lambda text: text.replace("\\", "\\\\").replace("'", "\\'")
    add = lambda part, folder: spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({PART} = '{quoted(part)}') LOCATION '{quoted(folder)}'")
    exists = _exists(spark, db, table)
    if not exists or _partition_columns(spark, db, table) != [PART]:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema.fields)
        whole = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first() if exists else None
        if exists:
            spark.sql(f"DROP TABLE {name}")
        parts = _new_version_path(database_folder(spark, db), table)
        spark.sql(f"CREATE TABLE {name} ({columns}, {PART} STRING) USING parquet PARTITIONED BY ({PART}) LOCATION '{quoted(parts)}'")
        if whole:
            add("inicial", whole.data_type)
    add(part, folder)
    spark.sql(f"REFRESH TABLE {name}")


def show_latest(spark: SparkSession, view: str, parts: str, key: str, batch: str, description: str, database: str | None = None) -> None:
    """Show, as ``view``, each key's rows from the last batch in the table ``parts`` that has this key."""
    (_, shown), (_, stored) = _qualified(spark, view, database), _qualified(spark, parts, database)
    columns = ", ".join(f"`{c}`" for c in spark.table(stored).columns if c not in (batch, PART))
    comment = description.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {shown} COMMENT '{comment}' AS SELECT {columns} FROM {stored} "
        f"LEFT SEMI JOIN (SELECT `{key}`, max(`{batch}`) AS `{batch}` FROM {stored} GROUP BY `{key}`) USING (`{key}`, `{batch}`)"
    )


def table_exists(spark: SparkSession, table: str, database: str | None = None) -> bool:
    return _exists(spark, _qualified(spark, table, database)[0], table)


def table_description(spark: SparkSession, table: str, database: str | None = None) -> str | None:
    db, _ = _qualified(spark, table, database)
    return spark.catalog.getTable(f"{db}.{table}").description


def read_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """Every row and column of a stored table, in no set order."""
    _, name = _qualified(spark, table, database)
    return spark.table(name)
