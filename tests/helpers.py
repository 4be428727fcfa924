"""Small inputs built by the tests themselves."""

import os

H = 3_600_000
M = 60_000
T0 = 1_374_912_000_000  # 2013-07-27 08:00:00 UTC, an hour boundary


def at(hour: int, minute: int, second: float = 0) -> int:
    """Epoch ms of hour:minute:second after T0's day start (hours from 0)."""
    return T0 - 8 * H + hour * H + minute * M + int(second * 1000)


def write_tables(tmp_dir, **tables):
    """Write DataFrames as ``<name>.parquet`` under ``tmp_dir``."""
    for name, df in tables.items():
        df.write.parquet(os.path.join(str(tmp_dir), f"{name}.parquet"))
    return str(tmp_dir)
