"""Date-partitioned tables of a warehouse folder, changed by commits.

Jobs write rows as loads, ``{warehouse}/_loads/{table}/load={id}/collected_date={date}``.
A load counts from the commit that names it: one small numbered file under
``{warehouse}/_commits`` that lists, for every table, the loads and dates it is
made of. So a change of several tables is seen as a whole or not at all, a job
that breaks off leaves only a load nobody names, and readers of the contents
before keep their files. Commits also carry marks, such as the last batch of a
stream. A plain table (a file or folder of Parquet) becomes part of a warehouse
without being copied.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from waitline import schemas
from waitline.sources import storage

QUARANTINE_LIVE = "quarantine_live_payloads"
QUARANTINE_WEATHER = "quarantine_weather_payloads"
COMMITS = "_commits"
DATE = "collected_date"
#: Stands for the dates of a plain table, which are not known by folder.
ANY_DATE = "*"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
ATTEMPTS = 20

#: Dates by load. A load is named by its id, or by its path if it lies elsewhere.
Parts = dict[str, list[str]]


class ChangedMeanwhile(Exception):
    """Another job changed what this one has replaced; running it again is safe."""


@dataclass(frozen=True)
class Contents:
    """What a warehouse holds as of one commit."""
    number: int = 0
    tables: dict[str, Parts] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


def contents(spark: SparkSession, warehouse: str, number: int | None = None) -> Contents:
    """The contents as of the newest commit, or of commit ``number``; empty before the first."""
    folder = f"{warehouse.rstrip('/')}/{COMMITS}"
    if number is None:
        number = max((int(n.split(".")[0]) for n in storage.names(spark, folder) if n.endswith(".json")), default=0)
    text = storage.read_text(spark, f"{folder}/{number:020d}.json") if number else None
    return Contents(number, **json.loads(text)) if text else Contents()


def plain_table(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    """The path of a table that is a plain file or folder."""
    paths = [f"{tables_dir.rstrip('/')}/{name}{end}" for end in (".parquet", "")]
    return next((p for p in paths if storage.exists(spark, p)), None)


def parts_without(parts: Parts, gone: Parts) -> Parts:
    left = {load: [d for d in dates if d not in gone.get(load, ())] for load, dates in parts.items()}
    return {load: dates for load, dates in left.items() if dates}


def parts_of(parts: Parts, wanted) -> Parts:
    """The parts whose date ``wanted`` accepts; plain tables may hold any date."""
    return {load: own for load, dates in parts.items() if (own := [d for d in dates if d == ANY_DATE or wanted(d)])}


def write_load(df: DataFrame, warehouse: str, name: str, cluster: bool = True) -> Parts:
    """Write rows as a new load of table ``name``; they count once it is committed.

    Rows are clustered by date before the write, so each task writes few dates;
    a date with very many rows is split over several tasks. Without ``cluster``
    they stay in the partitions they come in.
    """
    load = storage.new_version()
    path = f"{warehouse.rstrip('/')}/_loads/{name}/load={load}"
    storage.write_partitioned(df.hint("rebalance", DATE) if cluster else df, path, DATE)
    dates = sorted(n.partition("=")[2] for n in storage.names(df.sparkSession, path) if n.startswith(f"{DATE}="))
    return {load: dates} if dates else {}


def commit(spark: SparkSession, warehouse: str, add: dict[str, Parts], remove: dict[str, Parts] | None = None,
           marks: dict[str, int] | None = None, replaces: Contents | None = None) -> Contents:
    """Add and remove parts of tables and set marks, all at once.

    Removed parts must still be there. With ``replaces``, the tables of ``add`` lose
    all they had in those contents, and nothing may have been committed since. A
    plain table in the warehouse folder counts as what its table had before. Commits
    of several jobs are taken one after the other; where a file can be renamed over
    another (some object stores), run one job at a time.
    """
    remove = remove or {}
    for _ in range(ATTEMPTS):
        now = contents(spark, warehouse)
        if replaces is not None and replaces.number != now.number:
            raise ChangedMeanwhile(warehouse)
        tables = dict(now.tables)
        for name in {*add, *remove}:
            old = tables.get(name)
            if old is None:
                plain = plain_table(spark, warehouse, name)
                old = {plain: [ANY_DATE]} if plain else {}
            gone = remove.get(name, {})
            if any(d not in old.get(load, ()) for load, dates in gone.items() for d in dates):
                raise ChangedMeanwhile(f"{warehouse}: {name}")
            tables[name] = (({} if replaces is not None else parts_without(old, gone)) | add.get(name, {}))
        new = replace(now, number=now.number + 1, tables=tables, marks=now.marks | (marks or {}))
        text = json.dumps({"tables": new.tables, "marks": new.marks})
        if storage.write_new_text(spark, f"{warehouse.rstrip('/')}/{COMMITS}/{new.number:020d}.json", text):
            return new
    raise ChangedMeanwhile(warehouse)


def adopt(spark: SparkSession, warehouse: str, name: str, tables_dir: str) -> None:
    """Make table ``name`` of another folder part of this warehouse, once and without copying it."""
    mark = f"adopted {name}"
    if warehouse.rstrip("/") == tables_dir.rstrip("/") or mark in contents(spark, warehouse).marks:
        return
    other = contents(spark, tables_dir).tables.get(name)
    plain = plain_table(spark, tables_dir, name)
    if other is not None:
        root = f"{tables_dir.rstrip('/')}/_loads/{name}/load="
        parts = {load if "/" in load else root + load: dates for load, dates in other.items()}
    else:
        parts = {plain: [ANY_DATE]} if plain else {}
    commit(spark, warehouse, {name: parts}, marks={mark: 1})


def read_parts(spark: SparkSession, warehouse: str, name: str, parts: Parts, schema) -> DataFrame:
    """The rows of ``parts`` with the columns of ``schema``; no parts give an empty frame."""
    empty = spark.createDataFrame([], schema)
    by_base: dict[str, list[str]] = {}
    frames = []
    for load, dates in parts.items():
        path = load if "/" in load else f"{warehouse.rstrip('/')}/_loads/{name}/load={load}"
        if ANY_DATE in dates:
            plain = spark.read.parquet(path)
            frames.append(plain.select(*[plain[f.name].cast(f.dataType) for f in empty.schema.fields]))
        else:
            by_base.setdefault(path.rpartition("/")[0], []).extend(f"{path}/{DATE}={d}" for d in dates)
    for base, paths in by_base.items():
        frames.append(spark.read.schema(empty.schema).option("basePath", base).parquet(*paths).select(*empty.columns))
    out = frames[0] if frames else empty
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def read_raw(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Raw table ``name`` with its fixed schema, whichever jobs wrote its rows; an absent one reads as empty."""
    return read_parts(spark, warehouse, name, contents(spark, warehouse).tables.get(name, {}), schemas.RAW_SCHEMAS[name])
