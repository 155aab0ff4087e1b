"""Per-series alert evaluation state for the streaming alert job.

Runs inside ``applyInPandasWithState``, one call per (rule, series) and
micro-batch.  Ticks whose window the watermark has passed, or that lie more
than the allowed lateness before the series' newest sample, are final: their
episode transitions are emitted once, with ``final`` true.  The ticks after
those are evaluated again on every call from the buffered samples
and emitted with ``final`` false; a sink keeps only the latest such view of
each series, so when the input ends the result covers every tick.

The module has no dependency on the rest of the package and is pickled by
value, so executors run it without the package being installed on them.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_US = 15 * 1_000_000
LATENESS_US = 120 * 1_000_000
NONE = -(1 << 62)

STATE_DDL = ("done long, run_start long, run_last long, fired long, fire_value double, "
             "max_tick long, buffer string, params string")
OUTPUT_DDL = ("alertname string, metric string, job string, instance string, labels_json string, "
              "severity string, started_at long, fired_at long, resolved_at long, "
              "fire_value double, final boolean, marker boolean")


def _breach(value: float, op: str, threshold: float) -> bool:
    if value is None or math.isnan(value):
        return False
    if op == "==":
        return value == threshold
    if op == ">":
        return value > threshold
    return False


class _Run:
    """The open breaching run of a series, if any."""

    def __init__(self, start=NONE, last=NONE, fired=NONE, value=float("nan")):
        self.start, self.last, self.fired, self.value = start, last, fired, value

    @property
    def open(self) -> bool:
        return self.start != NONE


def _evaluate(values: list[tuple[int, float]], until: int, run: _Run, params: dict,
              last_tick: int | None, emit) -> _Run:
    """Walk ticks with values (sorted, all <= until), then close a run that
    ends before ``until``.  ``emit(run, resolved_at)`` reports fired runs."""
    hold = params["hold_ticks"]
    for tick, value in values:
        breach = _breach(value, params["op"], params["threshold"])
        if run.open and (tick != run.last + 1 or not breach):
            if run.fired != NONE:
                emit(run, run.last + 1)
            run = _Run()
        if breach:
            if not run.open:
                run = _Run(start=tick, last=tick)
            run.last = tick
            if run.fired == NONE and tick - run.start >= hold:
                run.fired, run.value = tick, value
                emit(run, None)
    if run.open and run.last < until:
        if run.fired != NONE:
            emit(run, run.last + 1)
        run = _Run()
    if run.open and run.fired != NONE and last_tick is not None:
        emit(run, None if run.last >= last_tick else run.last + 1)
    return run


def evaluate_series(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State function: ``key`` is (alertname, metric, job, instance, labels_json);
    batches hold tick, ts_us, value and the rule's op, threshold, hold_ticks,
    severity."""
    alertname, metric, job, instance, labels_json = key
    if state.exists:
        done, r_start, r_last, fired, fire_value, max_tick, buffer, params = state.get
        run = _Run(r_start, r_last, fired, fire_value)
        samples = json.loads(buffer)
        params = json.loads(params)
    else:
        done, run, max_tick, samples, params = NONE, _Run(), NONE, [], None
    for pdf in batches:
        if params is None and len(pdf):
            first = pdf.iloc[0]
            params = {"op": first["op"], "threshold": float(first["threshold"]),
                      "hold_ticks": int(first["hold_ticks"]), "severity": first["severity"]}
        for tick, ts_us, value in zip(pdf["tick"], pdf["ts_us"], pdf["value"]):
            if int(tick) > done:
                samples.append([int(tick), int(ts_us), float(value)])
                max_tick = max(max_tick, int(tick))
    rows = []

    def emitter(final: bool):
        def emit(r: _Run, resolved):
            rows.append((alertname, metric, job, instance, labels_json, params["severity"],
                         r.start, r.fired, resolved, r.value, final, False))
        return emit

    def tick_values(items):
        best: dict[int, tuple[int, float]] = {}
        for tick, ts_us, value in items:
            cur = best.get(tick)
            cand = (ts_us, value)
            if cur is None or cand[0] > cur[0] or (cand[0] == cur[0] and _greater(cand[1], cur[1])):
                best[tick] = cand
        return sorted((t, v[1]) for t, v in best.items())

    watermark_us = state.getCurrentWatermarkMs() * 1000
    # The next watermark will be at least the series' newest sample less the
    # lateness, so ticks before that are final already: a first micro-batch
    # over a long history leaves only its last two minutes in state.
    newest_us = max((s[1] for s in samples), default=0) // 1000 * 1000
    settled_us = max(watermark_us, newest_us - LATENESS_US)
    final_tick = -(-settled_us // STEP_US) - 1 if settled_us > 0 else NONE
    if params is not None:
        if final_tick > done:
            ready = [s for s in samples if s[0] <= final_tick]
            run = _evaluate(tick_values(ready), final_tick, run, params, None, emitter(True))
            samples = [s for s in samples if s[0] > final_tick]
            done = final_tick
        last_tick = max_tick
        if watermark_us > 0:
            last_tick = max(last_tick, -(-(watermark_us + LATENESS_US) // STEP_US))
        tail = _Run(run.start, run.last, run.fired, run.value)
        _evaluate(tick_values(samples), last_tick, tail, params, last_tick, emitter(False))
    rows.append((alertname, metric, job, instance, labels_json, None, None, None, None, None,
                 False, True))
    if params is not None and (run.open or samples):
        state.update((done, run.start, run.last, run.fired, run.value, max_tick,
                      json.dumps(samples), json.dumps(params)))
        state.setTimeoutTimestamp(max(done + 1, 0) * (STEP_US // 1000) + 1)
    elif state.exists:
        state.remove()
    yield pd.DataFrame(rows, columns=[c.split()[0] for c in OUTPUT_DDL.split(", ")])


def _greater(a: float, b: float) -> bool:
    """Value order with NaN above every number."""
    if math.isnan(a):
        return not math.isnan(b)
    if math.isnan(b):
        return False
    return a > b
