"""Score text toxicity using cumulative-link ordinal regression on sparse word features."""

from skygap.llm.toxicity.scoring import (
    Examples,
    ToxicityModel,
    collect_examples,
    score_toxicity,
)

__all__ = ["Examples", "ToxicityModel", "collect_examples", "score_toxicity"]
