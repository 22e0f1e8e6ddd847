"""Batch-scheduler accounting lines to batch events.

Each parser takes rows ``(site, host, lrms, file_name, line_no, line)`` and
returns one row per line with ``outcome`` (``parsed``, ``ignored`` or
``failed``), ``error`` and the typed event columns.  A bad line never fails the
job: every rule is a column expression, so parsing is a single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.barrier import emit
from gridtally.functions.durations import clock_or_seconds, clock_seconds
from gridtally.functions.numbers import FLOAT_RE, INT_RE, float_text, int_text
from gridtally.functions.times import from_epoch

# Event columns in output order, after the line identity and outcome columns.
EVENT_COLUMNS = [
    ("JobName", "string"),
    ("LocalUserID", "string"),
    ("LocalUserGroup", "string"),
    ("WallDuration", "bigint"),
    ("CpuDuration", "bigint"),
    ("StartTime", "timestamp_ntz"),
    ("EndTime", "timestamp_ntz"),
    ("Infrastructure", "string"),
    ("MachineName", "string"),
    ("Queue", "string"),
    ("MemoryReal", "bigint"),
    ("MemoryVirtual", "bigint"),
    ("Processors", "int"),
    ("NodeCount", "int"),
]

# Infrastructure descriptions written on events, per scheduler format.
INFRASTRUCTURE = {
    "PBS": "ACCT-CREAM-PBS",
    "LSF": "ACCT-CREAM-LSF",
    "SGE": "ACCT-CREAM-SGE",
    "SLURM": "ACCT-CREAM-SLURM",
    "HTCondor": "ACCT-CREAM-HTCONDOR",
}

# SLURM job states that mean the job stopped after using resources.
SLURM_FINISHED_STATES = ["CANCELLED", "COMPLETED", "FAILED", "NODE_FAIL", "PREEMPTED", "TIMEOUT"]

# SLURM memory suffixes and their power of 1024 relative to KB.
SLURM_MEMORY_UNITS = {"K": 0, "M": 1, "G": 2, "T": 3, "P": 4}

# One LSF token: a double-quoted string (doubled quotes escape) or a number.
LSF_TOKEN = r'"[^"]*+(?:""[^"]*+)*+"|-?[0-9]++(?:[.][0-9]*+)?'


# A column that parsers pass on untouched.
CARRIED = "_carried"


def _first_error(*rules: tuple[Column, str]) -> Column:
    """The message of the first rule whose condition is true, else NULL."""
    expr = None
    for cond, msg in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(msg)) if expr is None else expr.when(cond, F.lit(msg))
    return expr


def _stage(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add named intermediate columns, so later rules refer to them instead of repeating them."""
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def _finish(df: DataFrame, ignored: Column, error: Column, values: dict[str, Column],
            extra: dict[str, Column] | None = None) -> DataFrame:
    staged = _stage(df, {"_ignored": F.coalesce(ignored, F.lit(False))})
    beyond = _first_error(*[(values[n].isNull(), "value out of range") for n in ("StartTime", "EndTime", "WallDuration", "CpuDuration")])
    staged = _stage(staged, {"_error": F.when(~F.col("_ignored"), F.coalesce(error, beyond))})
    outcome = F.when(F.col("_ignored"), "ignored").when(F.col("_error").isNotNull(), "failed").otherwise("parsed")
    staged = _stage(staged, {"outcome": outcome})
    parsed = F.col("outcome") == "parsed"
    cols = [
        F.col("site").alias("Site"),
        F.col("host"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("outcome"),
        F.col("_error").alias("error"),
    ]
    for name, type_ in EVENT_COLUMNS:
        cols.append(F.when(parsed, values[name]).cast(type_).alias(name))
    for name, col in (extra or {}).items():
        cols.append(F.when(parsed, col).alias(name))
    if CARRIED in staged.columns:
        cols.append(F.col(CARRIED))
    return emit(staged, cols)


def _common(fmt: str) -> dict[str, Column]:
    return {"Infrastructure": F.lit(INFRASTRUCTURE[fmt]), "MachineName": F.col("host")}


def _c(name: str) -> Column:
    return F.col(name)


def parse_pbs(lines: DataFrame, mpi: bool = True) -> DataFrame:
    """PBS/Torque ``date;status;job;k=v ...`` lines; only end (``E``) records are events."""
    df = _stage(lines, {"_parts": F.split(F.col("line"), ";", -1)})
    df = _stage(df, {"_words": F.filter(F.split(F.get(_c("_parts"), 3), r"\s+"), lambda w: w != "")})
    kv = F.transform(_c("_words"), lambda w: F.struct(
        F.substring_index(w, "=", 1).alias("k"),
        F.substring(w, F.instr(w, "=") + 1, 1 << 30).alias("v"),
    ))
    df = _stage(df, {"_kv": F.map_from_entries(kv)})

    def val(key: str) -> Column:
        return F.try_element_at(_c("_kv"), F.lit(key))

    keys = {
        "user": "_user", "group": "_group", "start": "_start_t", "end": "_end_t",
        "exec_host": "_exec_host", "resources_used.walltime": "_wall_t", "resources_used.cput": "_cpu_t",
        "resources_used.mem": "_mem_t", "resources_used.vmem": "_vmem_t",
    }
    df = _stage(df, {alias: val(key) for key, alias in keys.items()})
    df = _stage(df, {"_hosts": F.split(_c("_exec_host"), r"\+")})
    df = _stage(df, {"_cores": F.flatten(F.transform(
        _c("_hosts"), lambda h: F.split(F.coalesce(F.get(F.split(h, "/"), 1), F.lit("")), ",")))})

    def strip2(t: Column) -> Column:
        return F.when(F.length(t) >= 2, t.substr(F.lit(1), F.length(t) - 2))

    df = _stage(df, {
        "_wall": clock_or_seconds(_c("_wall_t")),
        "_cpu": clock_or_seconds(_c("_cpu_t")),
        "_start": int_text(_c("_start_t")),
        "_end": int_text(_c("_end_t")),
        "_mem": int_text(strip2(_c("_mem_t"))),
        "_vmem": int_text(strip2(_c("_vmem_t"))),
        "_ncores": F.aggregate(
            _c("_cores"), F.lit(0).cast("bigint"),
            lambda acc, c: acc + F.when(
                F.instr(c, "-") > 0,
                F.get(F.split(c, "-"), 1).try_cast("bigint") - F.get(F.split(c, "-"), 0).try_cast("bigint") + 1,
            ).otherwise(F.lit(1).cast("bigint")),
        ),
        "_hosts_ok": F.forall(_c("_hosts"), lambda h: F.size(F.split(h, "/")) >= 2)
        & F.forall(_c("_cores"), lambda c: (F.instr(c, "-") == 0) | c.rlike(r"^[0-9]+-[0-9]+")),
        "_nnodes": F.size(F.array_distinct(F.transform(_c("_hosts"), lambda h: F.substring_index(h, "/", 1)))),
    })
    error = _first_error(
        (F.size(_c("_parts")) != 4, "line does not have 4 ';'-separated parts"),
        (F.exists(_c("_words"), lambda w: F.instr(w, "=") == 0), "word without '='"),
        (_c("_user").isNull() | _c("_group").isNull(), "missing user or group"),
        (_c("_start").isNull() | _c("_end").isNull(), "missing or invalid start or end"),
        (F.lit(mpi) & (_c("_exec_host").isNull() | ~_c("_hosts_ok") | _c("_ncores").isNull()),
         "missing or invalid exec_host"),
        (_c("_wall").isNull() | _c("_cpu").isNull(), "missing or invalid walltime or cput"),
        (_c("_mem").isNull() | _c("_vmem").isNull(), "missing or invalid mem or vmem"),
        (_c("_cpu") < 0, "negative cput"),
        (_c("_wall") < 0, "negative walltime"),
        (_c("_end") < _c("_start"), "end before start"),
    )
    ignored = (F.size(_c("_parts")) == 4) & (F.get(_c("_parts"), 1) != "E")
    values = {
        "JobName": F.get(_c("_parts"), 2),
        "LocalUserID": _c("_user"),
        "LocalUserGroup": _c("_group"),
        "WallDuration": _c("_wall"),
        "CpuDuration": _c("_cpu"),
        "StartTime": from_epoch(_c("_start")),
        "EndTime": from_epoch(_c("_end")),
        "Queue": F.lit("None"),
        "MemoryReal": _c("_mem"),
        "MemoryVirtual": _c("_vmem"),
        "Processors": _c("_ncores") if mpi else F.lit(0),
        "NodeCount": _c("_nnodes") if mpi else F.lit(0),
        **_common("PBS"),
    }
    return _finish(df, ignored, error, values)


def lsf_tokens(line: Column) -> Column:
    """LSF fields: quoted strings unquoted (empty ones NULL) and bare numbers, in order."""
    raw = F.regexp_extract_all(line, F.lit(LSF_TOKEN), 0)
    return F.transform(raw, lambda t: F.when(
        t.startswith('"'),
        F.when(F.length(t) > 2, F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))),
    ).otherwise(t))


def parse_lsf(lines: DataFrame, mpi: bool = True, scale: bool = False) -> DataFrame:
    """LSF ``lsb.acct`` lines; only ``JOB_FINISH`` records are events.

    Positions shift with the host lists: ``a = f22`` hosts were asked for,
    ``x = f(23+a)`` were used and ``o = a + x``.  With ``scale`` the durations
    are multiplied by the host factor ``f(25+o)``.
    """
    df = _stage(lines, {"_tok": lsf_tokens(F.col("line"))})

    def f(i: Column | int) -> Column:
        return F.get(_c("_tok"), i if isinstance(i, Column) else F.lit(i))

    df = _stage(df, {"_a": int_text(f(22), "int")})
    df = _stage(df, {"_x": int_text(f(_c("_a") + 23), "int")})
    df = _stage(df, {"_o": _c("_a") + _c("_x")})
    o = _c("_o")
    df = _stage(df, {
        "_factor": float_text(f(o + 25)) if scale else F.lit(1.0),
        "_end": int_text(f(2)),
        "_start": int_text(f(10)),
        "_cpu_raw": float_text(f(o + 28)) + float_text(f(o + 29)),
        "_mem": int_text(f(o + 54)),
        "_vmem": int_text(f(o + 55)),
        "_nnodes": F.when(_c("_x") > 0, F.size(F.array_distinct(
            F.slice(_c("_tok"), _c("_a") + 25, F.greatest(_c("_x"), F.lit(1)))))).otherwise(0),
    })
    df = _stage(df, {
        "_wall": (_c("_factor") * (_c("_end") - _c("_start"))).try_cast("bigint"),
        "_cpu": F.round(_c("_factor") * _c("_cpu_raw")).try_cast("bigint"),
    })
    error = _first_error(
        (F.size(_c("_tok")) == 0, "no fields"),
        (_c("_a").isNull() | (_c("_a") < 0) | _c("_x").isNull() | (_c("_x") < 0), "invalid host counts"),
        (F.size(_c("_tok")) <= o + 55, "line too short"),
        (_c("_end").isNull() | _c("_start").isNull(), "invalid start or end"),
        (_c("_cpu").isNull() | _c("_factor").isNull(), "invalid CPU time"),
        (_c("_mem").isNull() | _c("_vmem").isNull(), "invalid memory"),
        (_c("_cpu") < 0, "negative CPU time"),
        (_c("_wall") < 0, "negative wall time"),
        (_c("_end") < _c("_start"), "end before start"),
    )
    ignored = (F.size(_c("_tok")) > 0) & ~F.coalesce(f(0) == "JOB_FINISH", F.lit(False))
    values = {
        "JobName": f(3),
        "LocalUserID": f(11),
        "LocalUserGroup": F.lit(None).cast("string"),
        "WallDuration": _c("_wall"),
        "CpuDuration": _c("_cpu"),
        "StartTime": from_epoch(_c("_start")),
        "EndTime": from_epoch(_c("_end")),
        "Queue": F.coalesce(f(12), F.lit("None")),
        "MemoryReal": F.greatest(_c("_mem"), F.lit(0)),
        "MemoryVirtual": F.greatest(_c("_vmem"), F.lit(0)),
        "Processors": _c("_x") if mpi else F.lit(0),
        "NodeCount": _c("_nnodes") if mpi else F.lit(0),
        **_common("LSF"),
    }
    return _finish(df, ignored, error, values)


def parse_sge(lines: DataFrame, mpi: bool = True, millis: bool = False) -> DataFrame:
    """Grid Engine ``accounting`` lines (colon separated); keeps ``exec_host`` for host scaling."""
    df = _stage(lines, {"_v": F.split(F.col("line"), ":", -1)})

    def f(i: int) -> Column:
        return F.get(_c("_v"), i)

    div = 1000.0 if millis else 1.0
    df = _stage(df, {
        "_start": F.round(float_text(f(9)) / div).try_cast("bigint"),
        "_end": F.round(float_text(f(10)) / div).try_cast("bigint"),
        "_wall_raw": float_text(f(13)),
        "_cpu_raw": float_text(f(36)),
        "_mem": (float_text(f(37)) * 1048576).try_cast("bigint"),
        "_vmem": float_text(f(42)).try_cast("bigint"),
        "_procs": int_text(f(34), "int"),
    })
    df = _stage(df, {
        "_wall": F.round(_c("_wall_raw")).try_cast("bigint"),
        "_cpu": F.round(_c("_cpu_raw")).try_cast("bigint"),
    })
    error = _first_error(
        (F.size(_c("_v")) < 43, "line too short"),
        (_c("_start").isNull() | _c("_end").isNull() | _c("_wall").isNull() | _c("_cpu").isNull()
         | _c("_mem").isNull() | _c("_vmem").isNull() | (_c("_procs").isNull() if mpi else F.lit(False)),
         "missing or non-numeric field"),
        (_c("_cpu") < 0, "negative CPU time"),
        (_c("_wall") < 0, "negative wall time"),
        (_c("_end") <= 0, "end time at or before epoch 0"),
    )
    values = {
        "JobName": f(5),
        "LocalUserID": f(3),
        "LocalUserGroup": f(2),
        "WallDuration": _c("_wall"),
        "CpuDuration": _c("_cpu"),
        "StartTime": from_epoch(_c("_start")),
        "EndTime": from_epoch(_c("_end")),
        "Queue": F.lit("None"),
        "MemoryReal": _c("_mem"),
        "MemoryVirtual": _c("_vmem"),
        "Processors": _c("_procs") if mpi else F.lit(0),
        "NodeCount": F.lit(0),
        **_common("SGE"),
    }
    return _finish(df, F.lit(False), error, values, {"exec_host": f(1)})


def _slurm_memory(text: Column) -> Column:
    unit = F.substring(text, -1, 1)
    number = float_text(text.substr(F.lit(1), F.length(text) - 1))
    power = F.create_map(*[F.lit(x) for kv in SLURM_MEMORY_UNITS.items() for x in kv])[unit]
    return (number * F.pow(F.lit(1024.0), power)).try_cast("bigint")


def _local_to_utc(ts: Column, tz: str) -> Column:
    if tz.upper() in ("UTC", "Z", "GMT"):
        return ts
    return F.to_utc_timestamp(ts.cast("timestamp"), tz).cast("timestamp_ntz")


def parse_slurm(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """SLURM ``sacct -P`` lines; only finished states are events.  Times are local to ``tz``."""
    df = _stage(lines, {"_v": F.split(F.trim(F.col("line")), r"\|", -1)})

    def f(i: int) -> Column:
        return F.get(_c("_v"), i)

    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

    def mem_ok(t: Column) -> Column:
        return (t == "") | (t.rlike(r"[KMGTP]$") & float_text(t.substr(F.lit(1), F.length(t) - 1)).isNotNull())

    df = _stage(df, {
        "_start": _local_to_utc(F.when(f(4).rlike(iso), f(4).try_cast("timestamp_ntz")), tz),
        "_end": _local_to_utc(F.when(f(5).rlike(iso), f(5).try_cast("timestamp_ntz")), tz),
        "_wall": clock_seconds(f(6)),
        "_cpu": F.when(F.instr(f(7), ":") > 0, clock_seconds(f(7))).otherwise(int_text(f(7))),
        "_procs": int_text(f(9), "int"),
        "_nodes": int_text(f(10), "int"),
        "_mem_ok": mem_ok(f(12)) & mem_ok(f(13)),
    })
    error = _first_error(
        (F.size(_c("_v")) < 15, "line too short"),
        (~_c("_mem_ok"), "memory without a known unit suffix"),
        (_c("_wall").isNull(), "invalid elapsed time"),
        (_c("_cpu").isNull(), "invalid CPU time"),
        (_c("_start").isNull() | _c("_end").isNull(), "invalid start or end"),
        (_c("_procs").isNull() | _c("_nodes").isNull(), "invalid CPU or node count"),
        (_c("_cpu") < 0, "negative CPU time"),
        (_c("_end") < _c("_start"), "end before start"),
    )
    ignored = (F.size(_c("_v")) >= 15) & ~f(14).isin(SLURM_FINISHED_STATES)
    values = {
        "JobName": f(0),
        "LocalUserID": f(2),
        "LocalUserGroup": f(3),
        "WallDuration": _c("_wall"),
        "CpuDuration": _c("_cpu"),
        "StartTime": _c("_start"),
        "EndTime": _c("_end"),
        "Queue": F.when(f(8) != "", f(8)).otherwise("None"),
        "MemoryReal": F.when(f(12) != "", _slurm_memory(f(12))),
        "MemoryVirtual": F.when(f(13) != "", _slurm_memory(f(13))),
        "Processors": _c("_procs"),
        "NodeCount": _c("_nodes"),
        **_common("SLURM"),
    }
    return _finish(df, ignored, error, values)


def parse_htcondor(lines: DataFrame) -> DataFrame:
    """HTCondor history lines (pipe separated); an optional 11th field multiplies the durations."""
    df = _stage(lines, {"_v": F.split(F.trim(F.col("line")), r"\|", -1)})

    def f(i: int) -> Column:
        return F.get(_c("_v"), i)

    mult_text = f(10)
    df = _stage(df, {
        "_m": F.when(mult_text.isNull() | (mult_text == ""), F.lit(1.0)).otherwise(float_text(mult_text)),
        **{f"_i{i}": int_text(f(i)) for i in range(2, 10)},
    })
    any_bad = F.lit(False)
    for i in range(2, 10):
        any_bad = any_bad | _c(f"_i{i}").isNull()
    error = _first_error(
        (F.size(_c("_v")) < 10, "line too short"),
        (any_bad, "missing or non-numeric field"),
        (_c("_m").isNull(), "invalid multiplier"),
    )
    values = {
        "JobName": f(0),
        "LocalUserID": f(1),
        "LocalUserGroup": F.lit(None).cast("string"),
        "WallDuration": (_c("_i2") * _c("_m")).try_cast("bigint"),
        "CpuDuration": ((_c("_i3") + _c("_i4")) * _c("_m")).try_cast("bigint"),
        "StartTime": from_epoch(_c("_i5")),
        "EndTime": from_epoch(_c("_i6")),
        "Queue": F.lit("None"),
        "MemoryReal": _c("_i7"),
        "MemoryVirtual": _c("_i8"),
        "Processors": _c("_i9"),
        "NodeCount": F.lit(0),
        **_common("HTCondor"),
    }
    return _finish(df, F.lit(False), error, values)


PARSERS = {
    "PBS": parse_pbs,
    "LSF": parse_lsf,
    "SGE": parse_sge,
    "SLURM": parse_slurm,
    "HTCondor": parse_htcondor,
}


def parse_by_format(lines: DataFrame, fmt: str) -> DataFrame:
    """Parse the rows whose configured ``lrms`` is ``fmt`` with that format's parser."""
    return PARSERS[fmt](lines.where(F.col("lrms") == fmt))


_RESULT = [("outcome", "string"), ("error", "string"), *EVENT_COLUMNS, ("exec_host", "string")]


def parse_configured(lines: DataFrame) -> DataFrame:
    """Parse every line by its configured format, in one pass (SGE keeps ``exec_host``).

    Each format's parser sees its own lines and NULL in place of others, whose
    results it passes on.  Lines of an unknown format give no row.
    """
    none = F.lit(None).cast("struct<" + ", ".join(f"{n}: {t}" for n, t in _RESULT) + ">")
    rows = lines.select("site", "host", "file_name", "line_no", F.struct("lrms", "line", none.alias("result")).alias(CARRIED))
    carried = F.col(CARRIED)
    for fmt, parse in PARSERS.items():
        own = carried["lrms"] == fmt
        parsed = parse(rows.withColumn("line", F.when(own, carried["line"])))
        result = F.struct(*[F.col(n) if n in parsed.columns else F.lit(None).cast(t).alias(n) for n, t in _RESULT])
        rows = parsed.select(
            F.col("Site").alias("site"), "host", "file_name", "line_no",
            F.struct(carried["lrms"].alias("lrms"), F.when(~own, carried["line"]).alias("line"),
                     F.when(own, result).otherwise(carried["result"]).alias("result")).alias(CARRIED))
    return rows.where(carried["result"].isNotNull()).select(
        F.col("site").alias("Site"), "host", "file_name", "line_no", f"{CARRIED}.result.*")


__all__ = [
    "EVENT_COLUMNS",
    "FLOAT_RE",
    "INT_RE",
    "PARSERS",
    "parse_by_format",
    "parse_configured",
    "parse_htcondor",
    "parse_lsf",
    "parse_pbs",
    "parse_sge",
    "parse_slurm",
]
