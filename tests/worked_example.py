"""Example dataset of five users and seven items, with hand-computed expected results."""

RATINGS_BY_USER = {
    "1": {"10001": 5.0, "10002": 3.0, "10003": 2.5},
    "2": {"10001": 2.0, "10002": 2.5, "10003": 5.0, "10004": 2.0},
    "3": {"10001": 2.0, "10004": 4.0, "10005": 4.5, "10007": 5.0},
    "4": {"10001": 5.0, "10003": 3.0, "10004": 4.5, "10006": 4.0},
    "5": {
        "10001": 4.0,
        "10002": 3.0,
        "10003": 2.0,
        "10004": 4.0,
        "10005": 3.5,
        "10006": 4.0,
    },
}

ITEMS = ["10001", "10002", "10003", "10004", "10005", "10006", "10007"]

# Co-occurrence counts, with rows and columns in the order of ITEMS.
COUNT_MATRIX = [
    [5, 3, 4, 4, 2, 2, 1],
    [3, 3, 3, 2, 1, 1, 0],
    [4, 3, 4, 3, 1, 2, 0],
    [4, 2, 3, 4, 2, 2, 1],
    [2, 1, 1, 2, 2, 1, 1],
    [2, 1, 2, 2, 1, 2, 0],
    [1, 0, 0, 1, 1, 0, 1],
]
ROW_TOTALS = [21, 13, 17, 18, 10, 10, 4]

# Each user's scores before they are divided by ROW_TOTALS.
SCORE_NUMERATORS = {
    "1": [44, 31.5, 39, 33.5, 15.5, 18, 5],
    "2": [45.5, 32.5, 41.5, 36, 15.5, 20.5, 4],
    "3": [40, 18.5, 24.5, 38, 26, 16.5, 15.5],
    "4": [63, 37, 53.5, 55, 26, 33, 9.5],
    "5": [68, 42.5, 56.5, 59, 32, 34.5, 11.5],
}

RATINGS = [
    (user, item, rating)
    for user, item_ratings in RATINGS_BY_USER.items()
    for item, rating in item_ratings.items()
]

MODEL = [
    (item_a, item_b, count, total, count / total)
    for item_a, row, total in zip(ITEMS, COUNT_MATRIX, ROW_TOTALS)
    for item_b, count in zip(ITEMS, row)
    if count
]

SCORES = [
    (user, item, numerator / total)
    for user, row in SCORE_NUMERATORS.items()
    for item, numerator, total in zip(ITEMS, row, ROW_TOTALS)
]
