"""The command line lists every job."""

from __future__ import annotations

import contextlib
import io

from starmart.__main__ import main


def test_list_prints_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    names = out.getvalue().split()
    assert "revenue_by_country" in names and "fact_order_details" in names
    assert names == sorted(names)
