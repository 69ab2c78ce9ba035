"""Profile localisation and binding on made-up profile texts."""

from __future__ import annotations

from gnssflow.operators import profiles as prof
from gnssflow.schemas import AUX_FILES, PROFILES

# Made-up profile texts: padded keys, a commented key first, CRLF, and a trailing comment.
PPP = ("file-satantfile   =/aux/ant.atx\n"
       "file-rcvantfile   = /aux/ant.atx\n"
       "file-dcbfile      =/aux/missing.dcb\n"
       "file-ionofile     =\n"
       "any-other-key     =1\n")
SPP = ("#file-satantfile  =/old/ant.atx\r\n"
       "file-satantfile   =/aux/ant.atx\r\n"
       "file-rcvantfile   =/aux/ant.atx   # model\r\n")


def test_localize_and_bind(spark):
    profiles = spark.createDataFrame(
        [("PPP.conf", PPP), ("SPP.conf", SPP), ("PPP.conf", PPP), ("notes.txt", "x")], PROFILES)
    aux = spark.createDataFrame([("/aux/ant.atx", 10)], AUX_FILES)
    localized = {r.profile: r for r in
                 prof.localize_profiles(prof.scan_profiles(profiles), aux).collect()}
    assert set(localized) == {"PPP.conf", "SPP.conf"}
    assert localized["PPP.conf"].config == ("file-satantfile=ant.atx\n"
                                            "file-rcvantfile=ant.atx\n"
                                            "file-dcbfile      =/aux/missing.dcb\n"
                                            "file-ionofile     =\n"
                                            "any-other-key     =1\n")
    assert localized["PPP.conf"].resources == ["/aux/ant.atx", "/aux/ant.atx"]
    # The first match is the commented key, whose file does not exist: nothing changes.
    assert localized["SPP.conf"].config == SPP and localized["SPP.conf"].resources == []
    resources = [r.path for r in prof.distinct_resources(
        prof.localize_profiles(prof.scan_profiles(profiles), aux)).collect()]
    assert resources == ["/aux/ant.atx"]

    jobs = spark.createDataFrame(
        [("aaaa0010.17o", "n", "o", "c", "s", "/tmp/gnss/ion$1\\x.17i", 0, 10, "PPP.conf"),
         ("aaaa0010.17o", "n", "o", "c", "s", "/tmp/gnss/ion.17i", 0, 10, "SPP.conf")],
        "name string, nav_path string, obs_path string, clk_path string, sp3_path string, "
        "ionex_path string, rover_time_start long, rover_time_end long, profile string")
    bound = {r.profile: r.config for r in
             prof.bind_profiles(jobs, prof.localize_profiles(prof.scan_profiles(profiles), aux))
             .collect()}
    assert "file-ionofile=ion$1\\x.17i\n" in bound["PPP.conf"]
    assert "file-ionofile" not in bound["SPP.conf"]


def test_expand_and_specs(spark):
    work = spark.createDataFrame(
        [("aaaa0010.17o", "/n/aaaa0010.17n", "/o/aaaa0010.17o", "/c/x.clk", "/s/x.sp3",
          "/i/x.17i", 1483228830, 1483315170)],
        "name string, nav_path string, obs_path string, clk_path string, sp3_path string, "
        "ionex_path string, rover_time_start long, rover_time_end long")
    jobs = prof.expand_profiles(work, ["PPP.conf", "SPP.conf", "eSPP.conf"])
    assert jobs.count() == 3
    assert prof.expand_profiles(work, []).count() == 0
    spec = {r.profile: r for r in prof.job_specs(jobs).collect()}
    assert spec["PPP.conf"].output == "aaaa0010_PPP.pos"
    assert spec["eSPP.conf"].args == [
        "-k", "eSPP.conf", "-ts", "2017/01/01 00:00:30", "-te", "2017/01/01 23:59:30",
        "-o", "aaaa0010_eSPP.pos", "aaaa0010.17o", "aaaa0010.17n", "x.clk", "x.sp3", "x.17i"]
