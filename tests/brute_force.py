"""Brute-force reference implementations in plain Python and NumPy, for small inputs."""

import hashlib
import math
from collections import defaultdict

import numpy as np


def filter_valid_ratings(rows):
    return [row for row in rows if None not in row[:3] and 0 <= row[2] <= 5]


def regularized_means(keyed_values, lam):
    groups = defaultdict(list)
    for key, value in keyed_values:
        groups[key].append(value)
    return {
        key: math.fsum(values) / (len(values) + lam) for key, values in groups.items()
    }


def fit(rows, lam=4.0, b_u=None):
    """Fit item effects and then user effects in one pass, starting from the given user effects or from zero."""
    mu = math.fsum(row[2] for row in rows) / len(rows)
    b_i = regularized_means(
        (
            (item, rating - mu - (b_u or {}).get(user, 0))
            for user, item, rating, *_ in rows
        ),
        lam,
    )
    b_u = regularized_means(
        ((user, rating - mu - b_i[item]) for user, item, rating, *_ in rows), lam
    )
    return mu, b_i, b_u


def residuals(rows, mu, b_i, b_u):
    """Return the residuals of the rows that have both a user effect and an item effect."""
    return np.array(
        [r - mu - b_i[i] - b_u[u] for u, i, r, *_ in rows if u in b_u and i in b_i]
    )


def solve_joint_effects(rows, lam=4.0):
    """Solve the dense normal equations and return `{(kind, id): effect}`."""
    keys = sorted(
        {("user", row[0]) for row in rows} | {("item", row[1]) for row in rows}
    )
    index = {key: i for i, key in enumerate(keys)}
    mu = np.mean([row[2] for row in rows])
    lhs = lam * np.eye(len(keys))
    rhs = np.zeros(len(keys))
    for user, item, rating, *_ in rows:
        indices = [index["user", user], index["item", item]]
        lhs[np.ix_(indices, indices)] += 1
        rhs[indices] += rating - mu
    return dict(zip(keys, np.linalg.solve(lhs, rhs), strict=True))


def residual_matrix(rows):
    """Return the dense matrix of mean residuals, with its sorted user and item ids."""
    mu, b_i, b_u = fit(rows)
    user_index, item_index = (
        {key: i for i, key in enumerate(sorted(effects))} for effects in (b_u, b_i)
    )
    matrix = np.zeros((len(user_index), len(item_index)))
    pairs = ((user_index[row[0]], item_index[row[1]]) for row in rows)
    for cell, mean in regularized_means(
        zip(pairs, residuals(rows, mu, b_i, b_u), strict=True), 0
    ).items():
        matrix[cell] = mean
    return matrix, list(user_index), list(item_index)


def top_k_unrated(rows, score_fn, k=10):
    """Score every unrated pair and return each user's top k as `(user_id, rank, item_id, prediction)`."""
    rated_pairs = {row[:2] for row in rows}
    items = {row[1] for row in rows}
    result = []
    for user in {row[0] for row in rows}:
        scores = {
            item: score_fn(user, item)
            for item in items
            if (user, item) not in rated_pairs
        }
        top_items = sorted(
            scores.items(),
            key=lambda item_score: (-round(item_score[1], 9), item_score[0]),
        )[:k]
        result += [
            (user, rank, item, min(5.0, max(0.0, value)))
            for rank, (item, value) in enumerate(top_items, 1)
        ]
    return result


def draw(rows, fraction, seed):
    """Return each row with its stratum and whether it is sampled, by fully sorting every stratum."""

    def sort_key(row):
        user, item, rating, ts = row
        hash_input = ":".join(
            str(part)
            for part in (seed, user, item, ts, math.floor(2 * rating))
            if part is not None
        )
        return hashlib.md5(hash_input.encode()).hexdigest(), rating

    ratings = [row[2] for row in rows]
    cutoffs = {
        cutoff
        for cutoff in np.quantile(ratings, [0.25, 0.5, 0.75])
        if min(ratings) < cutoff < max(ratings)
    }
    strata = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        strata[int(sum(cutoff < row[2] for cutoff in cutoffs))].append(row)
    return [
        (*row, stratum, rank < math.ceil(fraction * len(stratum_rows)))
        for stratum, stratum_rows in strata.items()
        for rank, row in enumerate(stratum_rows)
    ]


def k_core(rows, min_degree):
    while True:
        items_by_user, users_by_item = defaultdict(set), defaultdict(set)
        for user, item, *_ in rows:
            items_by_user[user].add(item)
            users_by_item[item].add(user)
        filtered_rows = [
            row
            for row in rows
            if min(len(items_by_user[row[0]]), len(users_by_item[row[1]])) >= min_degree
        ]
        if len(filtered_rows) == len(rows):
            return rows
        rows = filtered_rows
