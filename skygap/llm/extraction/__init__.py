"""Extract the main text of web pages with gradient-boosted trees over DOM nodes and hierarchical decoding."""

from skygap.llm.extraction.extractor import extract_main_text, train_extractor
from skygap.llm.extraction.training_pages import composed_pages, self_annotated_pages

__all__ = [
    "composed_pages",
    "extract_main_text",
    "self_annotated_pages",
    "train_extractor",
]
