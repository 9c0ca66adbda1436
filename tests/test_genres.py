import random

import numpy as np
import pytest

from halfstar.models import genres
from halfstar.session import create_local_dataframe
from halfstar.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, make_ratings_df, to_tuples


def least_squares_predictions(ratings, movies):
    genres_by_item = {
        item_id: {genre.strip(" ") for genre in (genre_text or "").split("|")} - {""}
        for item_id, _, genre_text, *_ in movies
    }
    genre_names = sorted(set().union(*genres_by_item.values()))
    ratings_by_item = {}
    for _, item_id, rating, *_ in ratings:
        if item_id in genres_by_item:
            ratings_by_item.setdefault(item_id, []).append(rating)

    def build_features(item_id):
        return np.array(
            [1.0, *(genre in genres_by_item[item_id] for genre in genre_names)]
        )

    sqrt_weights = {
        item_id: (len(item_ratings) / (len(item_ratings) + 4)) ** 0.5
        for item_id, item_ratings in ratings_by_item.items()
    }
    design_matrix = np.vstack(
        [
            *(
                sqrt_weight * build_features(item_id)
                for item_id, sqrt_weight in sqrt_weights.items()
            ),
            2 * np.eye(len(genre_names) + 1)[1:],
        ]
    )
    targets = [
        *(
            sqrt_weight * np.mean(ratings_by_item[item_id])
            for item_id, sqrt_weight in sqrt_weights.items()
        ),
        *[0] * len(genre_names),
    ]
    coefficients = np.linalg.lstsq(design_matrix, targets)[0]
    return [
        (
            item_id,
            title,
            len(genres_by_item[item_id]),
            (
                float(np.clip(build_features(item_id) @ coefficients, 0, 5))
                if ratings_by_item
                else None
            ),
        )
        for item_id, title, *_ in movies
        if item_id not in ratings_by_item
    ]


def test_distributed_fit_matches_least_squares_reference(spark, monkeypatch, configure):
    monkeypatch.setattr(genres, "MAX_DIRECT_GENRES", 0)
    configure({"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(0)
    raw_genres = ["Drama", " Drama ", "drama", "War", "\tWar", ""]
    movies = [
        (item_id, "title", "|".join(rng.choices(raw_genres, k=rng.randrange(4))))
        for item_id in range(60)
    ]
    movies += [(60, None, None), (61, "new", "Unseen|War")]
    rated_movies = rng.choices(movies[:40], k=300)
    ratings = [
        (1, item_id, rng.choice([4.5, 5.0]) - 3 * ("War" in genre_text))
        for item_id, _, genre_text in rated_movies
    ]
    predictions_df = genres.predict_unrated(
        make_ratings_df(spark, ratings),
        create_local_dataframe(spark, movies, SCHEMAS["movies"]),
    )
    assert_same_rows(predictions_df, least_squares_predictions(ratings, movies))


def test_prediction_is_null_when_no_movie_is_rated(spark):
    movies_df = create_local_dataframe(
        spark, [(1, "new", "Drama|War")], SCHEMAS["movies"]
    )
    assert to_tuples(
        genres.predict_unrated(make_ratings_df(spark, [(1, 2, 3.0)]), movies_df)
    ) == [(1, "new", 2, None)]
