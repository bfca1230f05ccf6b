"""Rounds of the price search, with the SKUs spread over the cluster in chunks.

A chunk holds its SKUs' multipliers for all searches (a scenario and a start)
as arrays, so that a round is three short passes whatever the number of
searches. Only sums by item category and search return to the caller.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

CHUNK_CELLS = 1 << 19
CHUNK_SKUS = 32
ANCHOR_RANGES = 64
LEAST_GAIN = 1e-9
CHECKPOINT_ROUNDS = 8


class Searches(NamedTuple):
    """Bounds and band width of every search."""

    low: np.ndarray
    high: np.ndarray
    band: np.ndarray

    def of(self, live: np.ndarray) -> Searches:
        return Searches(*(x[live] for x in self))


class Chunk(NamedTuple):
    labels: list[tuple]
    category: np.ndarray
    block: np.ndarray
    alpha: np.ndarray
    beta: np.ndarray
    links: tuple[np.ndarray, ...]  # from row, to chunk, to row, effect; sorted by where they lead
    m: np.ndarray  # SKU x search, as the others below
    pull: np.ndarray
    goal: np.ndarray
    goal_pull: np.ndarray

    def moved(self, step: np.ndarray) -> Chunk:
        """After ``step`` (block x search) of the way to the goal."""
        share = step[self.block]
        return self._replace(m=self.m + share * (self.goal - self.m), pull=self.pull + share * (self.goal_pull - self.pull))


def chunk_of(skus: list[tuple], links: list[tuple], starts: np.ndarray) -> Chunk:
    """SKUs are (row, label, category, block, class, alpha, beta), links (from row, to chunk, to row, effect, effect at today's price).

    ``starts`` has the first multipliers by class of category and search.
    """
    skus = sorted(skus, key=lambda s: s[0])
    _, labels, category, block, kind, alpha, beta = zip(*skus) if skus else [()] * 7
    source, chunk, row, effect, today = (np.array(x) for x in (zip(*sorted(links, key=lambda x: x[1:3])) if links else [()] * 5))
    source, chunk, row = (x.astype(np.int64) for x in (source, chunk, row))
    beta = np.array(beta, float) - np.bincount(source, today.astype(float), len(skus))
    goal = starts[np.array(kind, np.int64)]
    none = np.zeros_like(goal)
    return Chunk(list(labels), np.array(category, np.int64), np.array(block, np.int64), np.array(alpha, float), beta, (source, chunk, row, effect.astype(float)), none, none, goal, none)


def best_in_band(alpha: np.ndarray, beta: np.ndarray, t: np.ndarray, d: np.ndarray) -> np.ndarray:
    """argmax of alpha m^2 + beta m over m in [t, t + d]."""
    peak = np.divide(-beta, 2 * alpha, out=np.zeros_like(beta), where=alpha != 0)
    rise = d * (alpha * (2 * t + d) + beta)
    return np.where(alpha < 0, np.clip(peak, t, t + d), np.where(rise > 0, t + d, t))


def anchor_events(chunk: Chunk, searches: Searches, live: np.ndarray, categories: int, ranges: int) -> Iterator[tuple[int, tuple]]:
    """What the chunk adds to the revenue of each category as a function of its lowest multiplier t.

    That is a quadratic in t between breakpoints. For each category and range
    of t: its coefficients where the range begins, and their changes inside.
    """
    low, high, d = searches
    n, width, top = len(chunk.alpha), len(low), high - d
    a = np.broadcast_to(chunk.alpha[:, None], (n, width))
    b = chunk.beta[:, None] + chunk.pull[:, live]
    peak = np.divide(-b, 2 * a, out=np.full_like(b, np.inf), where=a != 0)
    zero, at_peak = np.zeros_like(b), np.where(a < 0, b * np.where(a < 0, peak, 0) / 2, 0)
    end = np.stack([a, 2 * a * d + b, (a * d + b) * d])  # revenue at t + d
    begin = np.stack([a, b, zero])  # at t
    flat = np.stack([zero, zero, at_peak])
    first = np.where(a < 0, end, np.where(a > 0, begin, np.where(b > 0, end, begin)))
    times = np.stack([np.where(a < 0, peak - d, np.where(a > 0, peak - d / 2, np.inf)), np.where(a < 0, peak, np.inf)])
    changes = np.stack([np.where(a < 0, flat - end, end - begin), begin - flat])

    inside = np.clip(np.divide(times - low, top - low, out=np.zeros_like(times), where=top > low), 0, 1)
    part = np.where(times <= low, -1, np.minimum((inside * ranges).astype(np.int64), ranges - 1))
    search = np.broadcast_to(np.arange(width), (n, width))
    cell = chunk.category[:, None] * (ranges + 1) * width + search
    kept = times <= top
    at = np.concatenate([cell.ravel(), (cell + (part + 1) * width)[kept]])
    sums = [np.bincount(at, np.concatenate([first[i].ravel(), changes[:, i][kept]]), categories * (ranges + 1) * width) for i in range(3)]
    sums = np.cumsum(np.stack(sums).reshape(3, categories, ranges + 1, width), axis=2)

    later = kept & (part >= 0)
    key = (chunk.category[:, None] * ranges + part)[later]
    order = np.argsort(key, kind="stable")
    found = np.broadcast_to(search, times.shape)[later][order], times[later][order], np.moveaxis(changes, 1, 0)[:, later][:, order]
    bounds = np.searchsorted(key[order], np.arange(categories * ranges + 1))
    for c in np.unique(chunk.category):
        for r in range(ranges):
            of = slice(*bounds[c * ranges + r : c * ranges + r + 2])
            yield int(c * ranges + r), (sums[:, c, r], found[0][of], found[1][of], found[2][:, of])


def best_anchors(events: Iterator[tuple[int, tuple]], searches: Searches, ranges: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(category, revenue, t) with the best t of every search in each range of ``events``."""
    low, high, d = searches
    width, together = len(low), defaultdict(list)
    for key, event in events:
        together[key].append(event)
    for key, parts in together.items():
        category, part = divmod(key, ranges)
        start, stop = (low + (high - d - low) * (x / ranges) for x in (part, part + 1))
        sums, search, times, changes = zip(*parts)
        search = np.concatenate([np.arange(width), *search])
        times = np.clip(np.concatenate([start, *times]), start[search], stop[search])
        order = np.lexsort((times, search))
        search, times = search[order], times[order]
        changes = np.concatenate([sum(sums), *changes], axis=1)[:, order]
        firsts = np.searchsorted(search, np.arange(width))
        run = np.cumsum(changes, axis=1)
        a, b, c = run - (run[:, firsts] - changes[:, firsts])[:, search]
        following = np.append(times[1:], 0.0)
        following[np.append(firsts[1:], len(times)) - 1] = stop
        peak = np.divide(-b, 2 * a, out=following.copy(), where=a < 0)
        tried = np.concatenate([times, np.clip(peak, times, following)])
        value = np.tile(a, 2) * tried * tried + np.tile(b, 2) * tried + np.tile(c, 2)
        order = np.lexsort((-tried, value, np.tile(search, 2)))
        best = order[np.cumsum(np.bincount(search, minlength=width) * 2) - 1]
        yield category, value[best], tried[best]


def effects_on_others(chunk: Chunk, live: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """By chunk, the rows there and the pull on them that the goals here would make."""
    source, to, row, effect = chunk.links
    if len(source):
        new = np.flatnonzero(np.append(True, (to[1:] != to[:-1]) | (row[1:] != row[:-1])))
        pulls = np.add.reduceat(effect[:, None] * chunk.goal[source][:, live], new)
        for c in np.unique(to):
            of = to[new] == c
            yield int(c), (row[new][of], pulls[of])


def with_goal_pull(pair: tuple[Chunk, list], live: np.ndarray) -> Chunk:
    chunk, received = pair
    pull = np.zeros((len(chunk.alpha), len(live)))
    for row, part in received:
        pull[row] += part
    goal_pull = chunk.goal_pull.copy()
    goal_pull[:, live] = pull
    return chunk._replace(goal_pull=goal_pull)


def step_sums(chunk: Chunk, blocks: int) -> np.ndarray:
    """Objective, and its slope and curvature on the way to the goal, by block and search."""
    a, b = chunk.alpha[:, None], chunk.beta[:, None]
    m, pull, way, pull_way = chunk.m, chunk.pull, chunk.goal - chunk.m, chunk.goal_pull - chunk.pull
    sums = np.zeros((3, blocks, m.shape[1]))
    for total, part in zip(sums, (a * m * m + b * m + pull * m / 2, way * (2 * a * m + b + pull), a * way * way + way * pull_way / 2)):
        np.add.at(total, chunk.block, part)
    return sums


def search_rounds(chunks: RDD, searches: Searches, categories: int, blocks: int) -> tuple[RDD, np.ndarray]:
    """The chunks with the multipliers reached, and the objective by block and search.

    ``chunks`` has one chunk in each partition. Every search ends when a step gains less than a billionth.
    """
    n = chunks.getNumPartitions()
    ranges = min(n, ANCHOR_RANGES)

    def pulled(aimed: RDD, live: np.ndarray) -> RDD:
        sent = aimed.flatMap(lambda c: effects_on_others(c, live)).partitionBy(n, int).mapPartitions(lambda parts: [[p for _, p in parts]])
        return aimed.zip(sent).map(lambda pair: with_goal_pull(pair, live)).persist(StorageLevel.MEMORY_AND_DISK)

    def aim(chunk: Chunk, step: np.ndarray, anchors: np.ndarray, live: np.ndarray) -> Chunk:
        chunk, of = chunk.moved(step), searches.of(live)
        best = best_in_band(chunk.alpha[:, None], chunk.beta[:, None] + chunk.pull[:, live], anchors[chunk.category], of.band)
        goal = chunk.m.copy()
        goal[:, live] = np.clip(best, of.low, of.high)
        return chunk._replace(goal=goal)

    live = np.arange(len(searches.low))
    rising, step = np.ones((blocks, len(live)), bool), np.ones((blocks, len(live)))
    state, done = pulled(chunks, live), 0
    while len(live):
        of = searches.of(live)
        events = state.flatMap(lambda c, step=step, live=live, of=of: anchor_events(c.moved(step), of, live, categories, ranges))
        value, anchors = np.full((categories, len(live)), -np.inf), np.tile(of.low, (categories, 1))
        for category, reached, t in events.partitionBy(n, int).mapPartitions(lambda e, of=of: best_anchors(e, of, ranges)).collect():
            better = (reached > value[category]) | ((reached == value[category]) & (t < anchors[category]))
            value[category], anchors[category] = np.where(better, reached, value[category]), np.where(better, t, anchors[category])
        moved = pulled(state.map(lambda c, step=step, anchors=anchors, live=live: aim(c, step, anchors, live)), live)
        done += 1
        if done % CHECKPOINT_ROUNDS == 0:
            moved.checkpoint()
        objective, rise, bend = moved.map(lambda c: step_sums(c, blocks)).reduce(np.add)
        state.unpersist()
        state = moved
        step = np.clip(np.divide(-rise, 2 * bend, out=np.ones_like(rise), where=bend < 0), 0, 1)
        rising &= step * (rise + step * bend) > LEAST_GAIN * np.abs(objective)
        step = np.where(rising, step, 0.0)
        live = np.flatnonzero(rising.any(axis=0))
    return state, objective
