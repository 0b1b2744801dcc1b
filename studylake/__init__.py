"""Ingest, clean, load and analyse medical study registry records with Apache Spark."""

from studylake.lake import StudyLake
from studylake.session import build_session

__all__ = ["StudyLake", "build_session"]
