"""The recheck after an append, against a brute-force computation in plain Python."""

import statistics

from lendscope.plans.quality import recheck_after_append_df

KEY = "as_of_year int, respondent_id string, agency_code int, sequence_number bigint, loan_amount_000 bigint"


def quartiles(xs):
    xs = sorted(xs)
    def q(p):
        pos = p * (len(xs) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
    return q(0.25), q(0.75)


def iqr_flags(xs, over):
    q1, q3 = quartiles(over)
    iqr = q3 - q1
    return [x <= q1 - 1.5 * iqr or x >= q3 + 1.5 * iqr for x in xs]


def z_flags(xs, over):
    m = statistics.fmean(over)
    sd = statistics.pstdev(over)
    return [abs(x - m) > 1.96 * sd for x in xs]


def mad_flags(xs, over):
    m = statistics.median(over)
    mad = statistics.median([abs(v - m) for v in over])
    return [mad > 0 and abs(x - m) / mad > 3 for x in xs]


def test_recheck_matches_brute_force(spark):
    # Made-up register rows: an old table, then appended rows that repeat keys and add extremes.
    old = [(2012, "A", 1, i, 100 + (i % 7) * 10) for i in range(40)] + [(2012, "A", 1, 3, 150)]
    new = [(2012, "A", 1, 5, 9000), (2013, "B", 2, 1, 120), (2013, "B", 2, 1, 125),
           (2012, "A", 1, 39, 160), (2013, "C", 1, 7, 1)]
    base = spark.createDataFrame(old, KEY)
    appended = spark.createDataFrame(new, KEY)
    got = {r.check: r for r in recheck_after_append_df(base, appended).collect()}

    ox = [r[4] for r in old]
    ax = ox + [r[4] for r in new]
    for name, rule in (("iqr_amount", iqr_flags), ("zscore_amount", z_flags), ("mad_amount", mad_flags)):
        before = rule(ox, ox)
        after = rule(ax, ax)
        r = got[name]
        assert (r.rows_before, r.rows_after) == (len(old), len(old) + len(new))
        assert r.flagged_before == sum(before)
        assert r.flagged_after == sum(after)
        assert r.new_rows_flagged == sum(after[len(old):])
        assert r.old_rows_newly_flagged == sum(a and not b for a, b in zip(after, before))
        assert r.old_rows_cleared == sum(b and not a for a, b in zip(after, before))

    def counts(rows):
        c = {}
        for r in rows:
            c[r[:4]] = c.get(r[:4], 0) + 1
        return c
    cb, ca = counts(old), counts(old + new)
    d = got["duplicate_keys"]
    assert d.flagged_before == sum(1 for v in cb.values() if v > 1)
    assert d.flagged_after == sum(1 for v in ca.values() if v > 1)
    assert d.new_rows_flagged == sum(1 for r in new if ca[r[:4]] > 1)
    assert d.old_rows_newly_flagged == sum(cb[k] for k in cb if ca[k] > 1 and cb[k] <= 1)
