"""Models for imputing missing grant attributes and forecasting.

Each model is trained on the years before `TEST_YEAR` and evaluated on that year and later ones.
"""

TEST_YEAR = 2023
