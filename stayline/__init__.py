"""Stayline transforms raw intensive-care records into model-ready hourly time series using Spark."""

from stayline.plans.incremental import StoredCohort, StoredDataset
from stayline.plans.resumable import ResumableExtraction
from stayline.plans.stages import Extraction
from stayline.session import build_session
from stayline.sources.outputs import OutputFolder
from stayline.sources.tables import Records
from stayline.study import Study

__all__ = [
    "Extraction",
    "OutputFolder",
    "Records",
    "ResumableExtraction",
    "StoredCohort",
    "StoredDataset",
    "Study",
    "build_session",
]
