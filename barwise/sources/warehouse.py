"""A folder of stored tables that jobs read and rewrite.

Fact tables are kept by the calendar year of their date column, so a daily load
rewrites one year. Loads of many days, each a version of its own, write only the
days: those have folders that stand for them until their year is written again.
Small batches that come one after another are only added: readers put their rows in
place of the stored ones, until the year is written again. Every write goes to a
new folder, and a small numbered record
then names the folder that holds each year. The record is renamed into place
once all files are complete: a write that is cut short changes nothing, and a
plan may read the table that it is about to replace. One writer per table is
assumed; a second one that commits in between is noticed. Each record is a version
that can still be read. ``expire`` removes old ones, but only what the same
``Warehouse`` object wrote; older files stay until an operator of the store removes them.

A warehouse may be layered over a read-only folder of given table files
(``base``): years that were never written are read from there.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.merge import dedupe_by, upsert, upsert_few
from barwise.schemas import STORED, TableSpec, conform
from barwise.sources.workspace import work_root


WHOLE = "all"  # stands for the year of tables that aren't kept by year
FEW_BYTES = 8 << 20  # added rows below this size are sent to the stored ones; above it, both are exchanged once


def _is_day(part: str) -> bool:
    """Whether a part of a table is a single day rather than a year or the whole."""
    return "-" in part[1:]


def _year(part: str) -> int:
    return _dt.date.fromisoformat(part).year if _is_day(part) else int(part)


def _added(record: dict | None) -> dict[str, int]:
    """The folders of rows added to a version, oldest first, with their years."""
    return {folder: int(folder.rpartition("=")[2]) for folder in (record or {}).get("added") or ()}


def _with_year(spec: TableSpec, df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year(spec.year_of))


class Warehouse:
    """Stored tables under one root folder, optionally layered over given table files."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, base_tables: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.base_tables = set(base_tables) if base_tables is not None else None
        self._written: dict[str, list[str]] = {}  # folders and records of this object, by table
        self._awaited: set[str] = set()  # folders of days that are written, but not yet part of a version

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str = "warehouse", base: str | None = None, base_tables: list[str] | None = None
    ) -> "Warehouse":
        """A new warehouse in the session's work folder, empty or layered over ``base``."""
        return cls(spark, f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}", base, base_tables)

    def _base_path(self, name: str) -> str | None:
        if self.base is None or (self.base_tables is not None and name not in self.base_tables):
            return None
        return f"{self.base}/{name}.parquet"

    def _read_base(self, name: str) -> DataFrame | None:
        path = self._base_path(name)
        if path is None:
            return None
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    # ---- versions ---------------------------------------------------------

    def _files(self, *parts: str):
        """The file system of the warehouse and a path in it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join((self.root, *parts)))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, *parts: str) -> list[str]:
        files, path = self._files(*parts)
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

    def _size(self, *parts: str) -> int:
        files, path = self._files(*parts)
        return files.getContentSummary(path).getLength()

    def _numbers(self, name: str) -> list[int]:
        return [int(n.removesuffix(".json")) for n in self._names(name, "versions") if n.endswith(".json")]

    def _load(self, *parts: str) -> dict:
        files, path = self._files(*parts)
        stream = files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _save(self, content: dict, *parts: str) -> bool:
        """Writes a finished file into place by renaming it; False if there is one already."""
        files, draft = self._files(*parts[:-1], f"draft-{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(json.dumps(content).encode())
        stream.close()
        return files.rename(draft, self._files(*parts)[1])

    def _records(self, name: str) -> Iterator[dict]:
        """A table's records, newest first: number, folder by year, added folders, note, and whether other years are still the given ones.

        A record that belongs to a commit of several tables counts once that commit is in place.
        """
        for number in sorted(self._numbers(name), reverse=True):
            record = self._load(name, "versions", f"{number}.json")
            files, commit = self._files("_commits", f"{record.get('commit')}.json")
            if record.get("commit") is None or files.exists(commit):
                yield record

    def _current(self, name: str) -> dict | None:
        return next(self._records(name), None)

    def versions(self, name: str) -> dict[int, str | None]:
        """The readable versions of a table and the note each was written with, oldest first; 0 is the given table."""
        found = {record["number"]: record.get("note") for record in self._records(name)}
        if self._read_base(name) is not None:
            found[0] = None
        return dict(sorted(found.items()))

    def expire(self, name: str, keep: int = 3) -> dict[int, str | None]:
        """Removes what the newest ``keep`` versions don't need, writes that never finished included; returns those versions.

        Only files that this object wrote are removed, never given ones. Readers
        of the versions that are left aren't disturbed.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        versions = self.versions(name)
        left = dict(list(versions.items())[-keep:])
        records = [record for record in self._records(name) if record["number"] in left]
        needed = {folder for record in records for folder in (*record["folders"].values(), *_added(record)) if folder}
        needed |= self._awaited
        old = [f"versions/{number}.json" for number in versions if number not in left]
        written, self._written[name] = self._written.get(name, []), []
        for part in sorted(written, key=lambda part: not part.endswith(".json")):  # records first: none may name missing files
            inside = [f"{part}/{n}" for n in self._names(name, part) if n.startswith(("year=", "day="))] if part.startswith("data-") else []
            if part in needed or needed.intersection(inside) or part.endswith(".json") and part not in old:
                self._written[name].append(part)
                unneeded = [each for each in inside if each not in needed]
            else:
                unneeded = [part]
            for each in unneeded:
                files, path = self._files(name, each)
                files.delete(path, True)
        return left

    def clear_staging(self, label: str) -> None:
        """Removes the batches that this object staged under a label; what reads them must be done."""
        staged = self._written.get("_staging", [])
        for each in [folder for folder in staged if folder.rpartition("-")[0] == label]:
            files, path = self._files("_staging", each)
            files.delete(path, True)
            staged.remove(each)

    def _record(
        self, name: str, before: dict | None, folders: dict[str, str | None], given: bool, added: list[str] | None = None,
        commit: str | None = None, note: str | None = None,
    ) -> None:
        """Makes written folders the table's current ones, all at once, by renaming a finished record into place."""
        number = max(self._numbers(name), default=0) + 1
        content = {"number": number, "folders": folders, "given": given, "added": added or [], "commit": commit, "note": note}
        if self._current(name) != before or not self._save(content, name, "versions", f"{number}.json"):
            raise RuntimeError(f"another writer has changed {name} meanwhile")
        self._written.setdefault(name, []).append(f"versions/{number}.json")

    def exists(self, name: str) -> bool:
        return self._current(name) is not None or self._read_base(name) is not None

    def read(self, name: str, years: list[int] | None = None, from_year: int | None = None, version: int | None = None) -> DataFrame:
        """The table's rows in its declared columns.

        ``years`` (a list) or ``from_year`` (that year and later) leave out the
        folders of other years. ``version`` reads one of ``versions`` instead of the newest.
        """
        spec = STORED[name]
        if version is None:
            current = self._current(name)
        else:
            current = self._load(name, "versions", f"{version}.json") if version else None
        added = {
            folder: year for folder, year in _added(current).items()
            if (years is None or year in years) and (from_year is None or year >= from_year)
        }
        if not added:
            return self._read_written(spec, current, years, from_year)
        changed = sorted(set(added.values()))
        others = [c for c in spec.schema.fieldNames() if c != "id" and c not in spec.keys]
        merge = upsert_few if sum(self._size(name, folder) for folder in added) < FEW_BYTES else upsert
        stored, fresh = self._read_written(spec, current, changed), self._read_added(spec, list(added))
        merged = merge(stored, fresh, spec.keys, others, spec.schema, F.col("id"))
        return self._read_written(spec, current, years, from_year, changed).unionByName(merged)

    def _read_added(self, spec: TableSpec, folders: list[str]) -> DataFrame:
        """The newest of the added rows of each key."""
        batches: dict[str, list[str]] = {}
        for folder in folders:
            batches.setdefault(folder.partition("/")[0], []).append(f"{self.root}/{spec.name}/{folder}")
        rows = [self.spark.read.schema(spec.schema).parquet(*paths) for paths in batches.values()]
        if len(rows) == 1:
            return rows[0]
        numbered = [each.withColumn("_batch", F.lit(number)) for number, each in enumerate(rows)]
        return dedupe_by(reduce(DataFrame.unionByName, numbered), spec.keys, "_batch").drop("_batch")

    def _read_written(
        self, spec: TableSpec, current: dict | None, years: list[int] | None = None, from_year: int | None = None,
        without: list[int] | None = None,
    ) -> DataFrame:
        """A version's rows without the added ones; ``without`` names years to leave out."""
        name, without = spec.name, without or []
        folders = current["folders"] if current else {}

        def wanted(part: str) -> bool:
            if part == WHOLE:
                return True
            year = _year(part)
            return (years is None or year in years) and (from_year is None or year >= from_year) and year not in without

        def without_days(rows: DataFrame, days: list[str]) -> DataFrame:
            return rows.where(~F.col(spec.year_of).isin([_dt.date.fromisoformat(d) for d in days])) if days else rows

        days = [part for part in folders if _is_day(part)]
        changed = {str(_year(day)) for day in days}
        whole, partly = [], []
        for part, folder in folders.items():
            if folder and wanted(part):
                (partly if part in changed else whole).append(f"{self.root}/{name}/{folder}")
        parts = [self.spark.read.schema(spec.schema).parquet(*whole)] if whole else []
        if partly:
            parts.append(without_days(self.spark.read.schema(spec.schema).parquet(*partly), days))
        if not current or current["given"]:
            base = self._read_base(name)
            if base is None:
                raise FileNotFoundError(f"table {name} is neither stored nor given")
            if spec.year_of is not None:
                year = F.year(spec.year_of)
                if years is not None:
                    base = base.where(year.isin(list(years)))
                if from_year is not None:
                    base = base.where(year >= F.lit(from_year))
                if written := [int(part) for part in folders if not _is_day(part)] + without:
                    base = base.where(~year.isin(written))
                base = without_days(base, days)
            parts.append(conform(base, spec.schema))
        if not parts:
            return self.spark.createDataFrame([], spec.schema)
        return conform(reduce(DataFrame.unionByName, parts), spec.schema)

    # ---- writes -----------------------------------------------------------

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once beside the tables and read it back.

        Cuts the lineage of a batch that several later steps read, so the source
        scan is not repeated and a lost executor does not replay it.
        """
        folder = f"{label}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/_staging/{folder}"
        self._written.setdefault("_staging", []).append(folder)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write(self, spec: TableSpec, df: DataFrame) -> dict[str, str | None]:
        """Write rows to a new folder; returns the folder of each year in them."""
        folder, df = f"data-{uuid.uuid4().hex}", conform(df, spec.schema)
        path = f"{self.root}/{spec.name}/{folder}"
        self._written.setdefault(spec.name, []).append(folder)
        if spec.year_of is None:
            df.sortWithinPartitions(*spec.keys).write.parquet(path)
            return {WHOLE: folder}
        _with_year(spec, df).sortWithinPartitions("year", *spec.keys).write.partitionBy("year").parquet(path)
        years = [n.removeprefix("year=") for n in self._names(spec.name, folder) if n.startswith("year=")]
        return {year: f"{folder}/year={year}" for year in years}

    def create(self, name: str, df: DataFrame | None = None) -> bool:
        """Create a table when absent (empty unless ``df`` is given); True when created."""
        if self.exists(name):
            return False
        self.replace(name, df if df is not None else self.spark.createDataFrame([], STORED[name].schema))
        return True

    def replace(self, name: str, df: DataFrame) -> None:
        """Rewrite the whole table with ``df``, which may read the table itself."""
        self._record(name, self._current(name), self._write(STORED[name], df), given=False)

    def replace_years(self, name: str, df: DataFrame, years: list[int] | None = None, note: str | None = None) -> None:
        """Replace the given years, or those present in ``df``, which holds their full content and may read them.

        No other year is read or written, also when the table is still the given one.
        The new version keeps ``note``.
        """
        self.replace_together({name: (df, years)}, note)

    def replace_together(self, changes: dict[str, tuple[DataFrame, list[int] | None]], note: str | None = None) -> None:
        """Replace years of several tables, or whole ones that aren't kept by year, so that readers see all changes or none.

        All files are written first, then a record for each table; one last small file makes the records count.
        """
        commit, written = uuid.uuid4().hex if len(changes) > 1 else None, []
        for name, (df, years) in changes.items():
            spec, before = STORED[name], self._current(name)
            folders, given, added = self._write(spec, df), False, []
            if spec.year_of is not None:
                replaced = {str(year): None for year in years or ()} | folders
                kept = {part: folder for part, folder in (before["folders"] if before else {}).items() if (str(_year(part)) if _is_day(part) else part) not in replaced}
                folders = kept | replaced
                given = before["given"] if before else self._base_path(name) is not None
                added = [folder for folder, year in _added(before).items() if str(year) not in replaced]
            written.append((name, before, folders, given, added))
        for each in written:
            self._record(*each, commit, note)
        if commit:
            self._save({"tables": list(changes)}, "_commits", f"{commit}.json")

    def add(self, name: str, df: DataFrame) -> dict[int, int]:
        """Put rows in place of the stored ones of the same keys, which keep their ids, or beside them, without rewriting any.

        For tables kept by year. Writes only ``df``, which must be unique on the table's
        keys; whoever reads the table merges it. Returns how many such batches each of its years now has:
        ``replace_years`` with the year's own rows brings them back to none.
        """
        spec, before = STORED[name], self._current(name)
        folders = list(self._write(spec, df).values())
        if not folders:
            return {}
        given = before["given"] if before else self._base_path(name) is not None
        added = [*_added(before), *folders]
        self._record(name, before, before["folders"] if before else {}, given, added)
        every = list(_added({"added": added}).values())
        return {year: every.count(year) for year in _added({"added": folders}).values()}

    def replace_days(self, name: str, df: DataFrame, notes: dict[_dt.date, str], keep: int) -> None:
        """Replace single days one after another, each as a version with its own note, and keep the newest ``keep`` versions.

        ``df`` holds the full content of all days in ``notes`` and may read them.
        It is written once, before the first version; nothing else is rewritten.
        """
        if merge := sorted({day.year for day in notes}.intersection(_added(self._current(name)).values())):
            self.replace_years(name, self.read(name, years=merge), merge)  # added rows would hide the new days
        spec, folder = STORED[name], f"data-{uuid.uuid4().hex}"
        self._written.setdefault(name, []).append(folder)
        rows = conform(df, spec.schema).withColumn("day", F.col(spec.year_of)).repartition("day")
        rows.sortWithinPartitions("day", *spec.keys).write.partitionBy("day").parquet(f"{self.root}/{name}/{folder}")
        self._awaited = {f"{folder}/day={day}" for day in notes}
        try:
            for day in sorted(notes):
                before, own = self._current(name), f"{folder}/day={day}"
                given = before["given"] if before else self._base_path(name) is not None
                self._record(name, before, (before["folders"] if before else {}) | {str(day): own}, given, list(_added(before)), note=notes[day])
                self._awaited.discard(own)
                self.expire(name, keep)
        finally:
            self._awaited = set()

    def import_tables(self, tables_dir: str, names: list[str]) -> None:
        """Load given table files into the warehouse layout, skipping tables that exist."""
        from barwise.sources.tables import read_table

        for name in names:
            self.create(name, read_table(self.spark, tables_dir, name))

    def write_report(self, name: str, df: DataFrame, run_id: str | None = None) -> DataFrame:
        """Write one run's report (load report, run log...) and return it read back.

        Each run lands in its own folder of ``_reports/<name>``, so the folder is
        a log of all runs, and a rerun of the same run id replaces only its own rows.
        """
        path = f"{self.root}/_reports/{name}/logged_run={run_id or uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def report_log(self, name: str) -> DataFrame:
        """Every run's rows of a report, with the run's id as ``logged_run``."""
        return self.spark.read.parquet(f"{self.root}/_reports/{name}")
