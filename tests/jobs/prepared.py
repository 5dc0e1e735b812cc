"""Pandas reference implementations of the studies' preprocessing steps."""

from __future__ import annotations

import csv

import numpy as np
import pandas as pd

from tests.support import load


def is_train(df: pd.DataFrame, holdout_digits: int = 3) -> np.ndarray:
    """Return a mask of the training rows, split on the last digit of the row ID."""
    return df.index % 10 >= holdout_digits


def fences(values: pd.Series) -> tuple[float, float]:
    """Return the Tukey outlier fences, Q1 - 1.5 * IQR and Q3 + 1.5 * IQR."""
    q1, q3 = values.quantile([0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def bookings(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return features and labels for the cleaned hotel bookings, dropping rows with nulls."""
    df = load(data_dir, "hotel_bookings").replace({"no_of_children": {9: 3, 10: 3}})
    price = df.avg_price_per_room
    df = df.assign(
        avg_price_per_room=price.mask(price >= 500, fences(price)[1])
    ).dropna()
    return df.drop(columns="booking_status"), (df.booking_status == "Canceled").astype(
        int
    )


def visa_cases(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return features and labels for the cleaned visa cases, dropping rows with nulls."""
    df = load(data_dir, "visa_cases").dropna()
    features = df.assign(no_of_employees=df.no_of_employees.abs()).drop(
        columns="case_status"
    )
    return features, (df.case_status == "Certified").astype(int)


def feed_records(data_dir: str, feed: str) -> pd.DataFrame:
    """Parse a CSV feed into string columns, dropping lines whose field count differs from the header's."""
    lines = load(data_dir, "csv_lines")
    lines = lines[lines.feed == feed]
    fields = lines.line_text.map(lambda text: next(csv.reader([text]), []))
    header = fields[lines.line_no == 1].iloc[0]
    fields = fields[(lines.line_no > 1) & (fields.map(len) == len(header))]
    return pd.DataFrame(list(fields), fields.index, header)
