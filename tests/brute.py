"""Slow, obvious re-statements of the backtest rules, used to check the Spark plans.

Everything here loops over plain Python rows; nothing is shared with the library.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

TOL = 1e-9


def current_bars(raw: pd.DataFrame) -> pd.DataFrame:
    raw = raw.copy()
    for c in ["open", "high", "low", "close", "adj_close"]:
        raw[c] = raw[c].astype("float64")
        raw.loc[raw[c].isna(), c] = np.nan
    raw = raw.sort_values(["symbol", "bar_date", "fetched_at", "fetch_id"])
    cur = raw.groupby(["symbol", "bar_date"], as_index=False).tail(1)
    return cur.rename(columns={"bar_date": "date"}).reset_index(drop=True)


def clean_bars(cur: pd.DataFrame) -> pd.DataFrame:
    ok = cur["open"].notna() & cur["close"].notna() & (cur["open"] > 0) & (cur["close"] > 0)
    return cur[ok].reset_index(drop=True)


def ema(xs, span):
    a = 2.0 / (span + 1)
    out, e = [], None
    for x in xs:
        e = x if e is None else e + a * (x - e)
        out.append(e)
    return out


def indicators(closes, n):
    rows = len(closes)
    sma = [None if t + 1 < n else sum(closes[t + 1 - n:t + 1]) / n for t in range(rows)]
    f, s = ema(closes, 12), ema(closes, 26)
    macd = [f[t] - s[t] if t >= 25 else None for t in range(rows)]
    sig = [None] * rows
    if rows >= 26:
        e9 = ema(macd[25:], 9)
        for t in range(33, rows):
            sig[t] = e9[t - 25]
    return sma, macd, sig


def backtest(dates, prices, closes, n, start, end, capital):
    """Daily rows of one run as dicts, following the stated rules literally."""
    sma, macd, sig = indicators(prices, n)
    first = max(n, 34) - 1
    rows = []
    for t in range(first, len(dates)):
        if start <= dates[t] <= end:
            rows.append((dates[t], prices[t], closes[t], sma[t], macd[t], sig[t]))
    out = []
    prev_side, prev_entry, held, cum = 0, 0.0, 0, 0.0
    last_qty = None
    prev_value = prev_close = None
    first_close = rows[0][2] if rows else None
    for d, p, c, m, mc, ms in rows:
        band = TOL * p
        if abs(mc - ms) <= band:
            msig = "no signal"
        elif mc > ms:
            msig = "long"
        else:
            msig = "short"
        if p - m > band:
            expo = "long"
        elif m - p > band and msig == "short":
            expo = "short"
        else:
            expo = "cash"
        side = {"long": 1, "short": -1, "cash": 0}[expo]
        pnl = 0.0
        if side != prev_side:
            pnl = prev_side * (c - prev_entry) * held
            cum += pnl
            bal = capital + cum
            if side != 0:
                entry, qty = c, int(round(bal / c))
            else:
                entry, qty = 0.0, 0
            held = qty
            balance = bal
        elif side == 0:
            entry, qty, balance = 0.0, 0, capital + cum
            held = 0
        else:
            entry, qty, balance = prev_entry, None, None
        if qty is not None:
            last_qty = qty
        value = capital + cum + side * (last_qty or 0) * (c - entry)
        hold_value = capital * c / first_close
        hold_lr = None if prev_close is None else math.log(c / prev_close)
        strat_lr = None
        if prev_value is not None and value > 0 and prev_value > 0:
            strat_lr = math.log(value / prev_value)
        out.append(dict(date=d, close=c, sma=m, macd=mc, macd_ema=ms, macd_signal=msig, exposure=expo,
                        entry_price=entry, trade_qty=qty, realised_pnl=pnl, balance=balance,
                        strategy_value=value, hold_value=hold_value, hold_log_return=hold_lr,
                        strategy_log_return=strat_lr, position=side * (last_qty or 0)))
        prev_side, prev_entry, prev_close, prev_value = side, entry, c, value
    return out


def standard_daily(clean: pd.DataFrame, n=50, start=dt.date(2014, 1, 1), end=dt.date(2021, 12, 31),
                   capital=100000.0, price="close") -> pd.DataFrame:
    frames = []
    for sym, g in clean.sort_values("date").groupby("symbol"):
        rows = backtest(list(g["date"]), list(g[price]), list(g["close"]), n, start, end, capital)
        if rows:
            f = pd.DataFrame(rows)
            f.insert(0, "symbol", sym)
            frames.append(f)
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def run_figures(rows, capital):
    """Rows, total return and cagr-basis figures of one run's daily dicts (strategy portfolio)."""
    if not rows:
        return None
    n = len(rows)
    first, last = rows[0]["strategy_value"], rows[-1]["strategy_value"]
    total = last / first - 1 if first != 0 else None
    cagr = (1 + total) ** (252.0 / n) - 1 if total is not None and last > 0 else None
    lr = [r["strategy_log_return"] for r in rows if r["strategy_log_return"] is not None]

    def sd(xs):
        if len(xs) < 2:
            return None
        m = sum(xs) / len(xs)
        return math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1)) * math.sqrt(252)

    vol = sd(lr)
    down = sd([x for x in lr if x < 0])
    sharpe = cagr / vol if cagr is not None and vol not in (None, 0) else None
    sortino = cagr / down if cagr is not None and down not in (None, 0) else None
    hold_total = rows[-1]["hold_value"] / rows[0]["hold_value"] - 1
    return dict(rows=n, total_return=total, ret=cagr, volatility=vol, sharpe=sharpe, sortino=sortino,
                hold_total=hold_total)
