"""Item-to-item recommendations on Spark, based on item co-occurrence in user ratings."""

from shelfmate.operators.model import fit
from shelfmate.operators.ratings import as_ratings
from shelfmate.operators.scoring import recommend, score
from shelfmate.session import build_session
from shelfmate.sources.scratch import save_result, scope

__all__ = [
    "as_ratings",
    "build_session",
    "fit",
    "recommend",
    "save_result",
    "scope",
    "score",
]
