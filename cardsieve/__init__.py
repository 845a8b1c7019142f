"""Fraud detection on payment streams and tables with PySpark."""

from cardsieve.rules import DEFAULT_RULES, Rules
from cardsieve.session import build_session
from cardsieve.sources.folder import Folder
from cardsieve.sources.topics import FolderTopic, KafkaTopic

__all__ = [
    "DEFAULT_RULES",
    "Folder",
    "FolderTopic",
    "KafkaTopic",
    "Rules",
    "build_session",
]
