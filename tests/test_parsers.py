from datetime import datetime

from log_lines import lines_df

from gridtally.sources import scheduler

# Accounting lines of one job that ran from 1700000000 to 1700003600 with 3,600 s of wall time.
PBS = ("11/14/2023 23:13:20;E;71.lrms;user=u1 group=g1 start=1700000000 end=1700003600 "
       "exec_host=n1/0-1,5+n2/3 resources_used.cput=00:50:00 resources_used.mem=2048kb "
       "resources_used.vmem=4096kb resources_used.walltime=3600")
LSF = ('"JOB_FINISH" "9.1" 1700003600 72 0 0 2 0 0 0 1700000000 "u1" "q1" "" "" "" "sub" "" "" "" "" "" 0 2 '
       '"n1" "n2" 64 2.0 "" "echo ""hi""" 2900.4 99.7 0 0 0 0 0 0 0 0 0 0 0 0 0 0 0 0 0 "" "" 0 2 "" "" 0 2048 -1')
SGE = ("q1:n1:g1:u1:job:73:sge:0:0:1700000000:1700003600:0:0:3600.4:0:0:0:0:0:0:0:0:0:0:0:0:0:0:0:0:0:"
       "NONE:dept:NONE:4:0:2999.5:0.5:0:NONE:0:NONE:4096.0")
SLURM = "74|job|u1|g1|2023-11-14T22:13:20|2023-11-14T23:13:20|01:00:00|49:59.6|q1|4|2|n[1-2]|1.5M||COMPLETED"
HTCONDOR = "ce#75.0|u1|3600|2900|100|1700000000|1700003600|2048|4096|4"
BLAH = ('"timestamp=2023-11-14 22:00:00" "userDN=/O=Test/CN=u1" "userFQAN=/vo1/sim/Role=prod" '
        '"userFQAN=/vo1" "ceID=ce1" "jobID=G71" "lrmsID=71.lrms"')

START = datetime(2023, 11, 14, 22, 13, 20)
END = datetime(2023, 11, 14, 23, 13, 20)


def first(df):
    return df.orderBy("line_no").collect()[0]


def test_pbs_end_record(spark):
    r = first(scheduler.parse_pbs(lines_df(spark, [PBS])))
    assert r.outcome == "parsed" and r.error is None
    assert (r.JobName, r.LocalUserID, r.LocalUserGroup) == ("71.lrms", "u1", "g1")
    assert (r.WallDuration, r.CpuDuration, r.Processors, r.NodeCount) == (3600, 3000, 4, 2)
    assert (r.MemoryReal, r.MemoryVirtual, r.StartTime, r.EndTime) == (2048, 4096, START, END)
    assert r.Infrastructure == "ACCT-CREAM-PBS" and r.Queue == "None" and r.MachineName == "lrms.example"


def test_pbs_odd_lines(spark):
    odd = [
        PBS.replace(";E;", ";S;"),              # start record: not an event
        "",                                     # blank line
        "junk without separators",
        PBS.replace("group=g1", "group=g1 stray"),
        PBS.replace("walltime=3600", "walltime=-5"),
        PBS.replace("end=1700003600", "end=1699999999"),
    ]
    rows = scheduler.parse_pbs(lines_df(spark, odd)).orderBy("line_no").collect()
    assert [r.outcome for r in rows] == ["ignored", "failed", "failed", "failed", "failed", "failed"]
    assert rows[0].error is None and all(r.error for r in rows[1:])
    assert all(r.JobName is None for r in rows)


def test_lsf(spark):
    r = first(scheduler.parse_lsf(lines_df(spark, [LSF], "LSF")))
    assert r.outcome == "parsed"
    assert (r.JobName, r.LocalUserID, r.Queue, r.LocalUserGroup) == ("72", "u1", "q1", None)
    assert (r.WallDuration, r.CpuDuration, r.Processors, r.NodeCount) == (3600, 3000, 2, 2)
    assert (r.MemoryReal, r.MemoryVirtual) == (2048, 0)


def test_lsf_scaled_by_host_factor(spark):
    r = first(scheduler.parse_lsf(lines_df(spark, [LSF], "LSF"), scale=True))
    assert (r.WallDuration, r.CpuDuration) == (7200, 6000)


def test_lsf_odd_lines(spark):
    rows = scheduler.parse_lsf(lines_df(spark, ['"JOB_START" "9.1" 1', LSF[:200], ""], "LSF")).orderBy("line_no").collect()
    assert [r.outcome for r in rows] == ["ignored", "failed", "failed"]


def test_sge(spark):
    r = first(scheduler.parse_sge(lines_df(spark, [SGE], "SGE")))
    assert r.outcome == "parsed"
    assert (r.JobName, r.LocalUserID, r.LocalUserGroup) == ("73", "u1", "g1")
    assert (r.WallDuration, r.CpuDuration, r.Processors, r.NodeCount) == (3600, 3000, 4, 0)
    assert (r.MemoryReal, r.MemoryVirtual, r.exec_host) == (524288, 4096, "n1")


def test_slurm(spark):
    r = first(scheduler.parse_slurm(lines_df(spark, [SLURM], "SLURM")))
    assert r.outcome == "parsed"
    assert (r.WallDuration, r.CpuDuration, r.Processors, r.NodeCount) == (3600, 3000, 4, 2)
    assert (r.MemoryReal, r.MemoryVirtual, r.StartTime, r.EndTime, r.Queue) == (1536, None, START, END, "q1")


def test_slurm_states_and_memory(spark):
    odd = [SLURM.replace("COMPLETED", "CANCELLED by 10234"), SLURM.replace("|1.5M|", "|0|"), SLURM[:20]]
    rows = scheduler.parse_slurm(lines_df(spark, odd, "SLURM")).orderBy("line_no").collect()
    assert [r.outcome for r in rows] == ["ignored", "failed", "failed"]


def test_htcondor(spark):
    rows = scheduler.parse_htcondor(lines_df(spark, [HTCONDOR, HTCONDOR + "|", "ce#76.0|u1|5|0|0|1|2|0|0|1|1.5"],
                                             "HTCondor")).orderBy("line_no").collect()
    assert (rows[0].CpuDuration, rows[0].Processors, rows[0].NodeCount) == (3000, 4, 0)
    assert (rows[0].MemoryReal, rows[0].MemoryVirtual) == (2048, 4096)
    assert rows[1].outcome == "parsed" and rows[1].WallDuration == 3600
    assert rows[2].WallDuration == 7
