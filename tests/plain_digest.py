"""Alert notices by following each group check by check: what the joins have to agree with."""

from __future__ import annotations

import heapq

import pandas as pd


def replay_digest(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay the notification grouping of one alert name over one session.

    Input columns: alertname, series, fired (s), resolved (s, NaN if never),
    until (s).  A group opens at a firing while closed, is checked after the
    wait and then every interval up to ``until``; a check sends a row when
    the firing set changed since the last row, or is non-empty and the
    repeat time passed; a check with nothing firing closes the group.
    """
    name = pdf["alertname"].iloc[0]
    until = int(pdf["until"].iloc[0])
    eps = sorted(zip(pdf["fired"].astype("int64"),
                     pdf["resolved"].fillna(float("inf")), pdf["series"]))
    rows = []
    i, n = 0, len(eps)
    active: dict[str, int] = {}
    ends: list[tuple[float, int, str]] = []
    close_at = None
    while i < n:
        if close_at is not None:
            while i < n and eps[i][0] <= close_at:
                i += 1
            if i >= n:
                break
        opened = eps[i][0]
        check = opened + 30
        last_set: tuple[str, ...] = ()
        last_sent = None
        close_at = None
        while check <= until:
            while i < n and eps[i][0] <= check:
                f, r, s = eps[i]
                active[s] = active.get(s, 0) + 1
                heapq.heappush(ends, (r, i, s))
                i += 1
            while ends and ends[0][0] <= check:
                _, _, s = heapq.heappop(ends)
                active[s] -= 1
                if active[s] == 0:
                    del active[s]
            current = tuple(sorted(active))
            repeat = bool(current) and last_sent is not None and \
                check - last_sent >= 3 * 3600
            if current != last_set or repeat:
                resolved = tuple(sorted(set(last_set) - set(current)))
                rows.append((name, check, list(current), list(resolved)))
                last_set, last_sent = current, check
            if not current:
                close_at = check
                break
            check += 300
        if close_at is None:
            break
    return pd.DataFrame(rows, columns=["alertname", "sent_at", "firing", "resolved"])
