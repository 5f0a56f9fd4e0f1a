"""An exact Jaccard self-join on word shingles, using prefix filtering under multiple global token orderings."""

from skygap.llm.jaccard.join import drop_near_copies, find_near_copies
from skygap.llm.jaccard.similarity import Similarity

__all__ = ["Similarity", "drop_near_copies", "find_near_copies"]
