"""Quayside: ingest, validate and store messy data with Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and ``storage`` writers. ``plans`` and ``streaming`` combine them into runnable jobs.
"""

from quayside.errors import ContractError, QuaysideError
from quayside.functions.numbers import NumberFormat
from quayside.operators.cleaning import CleaningRules
from quayside.operators.contracts import Contract, Field
from quayside.operators.lookups import lookup
from quayside.operators.validation import validate
from quayside.sources.csv_folder import CsvFolder
from quayside.sources.fetchers import FetchPolicy, Response
from quayside.sources.paged_api import fetch_collections
from quayside.storage.submissions import SubmissionStore
from quayside.storage.tables import CsvStore, TableStore

__version__ = "0.1.0"
__all__ = [
    "CleaningRules",
    "Contract",
    "ContractError",
    "CsvFolder",
    "CsvStore",
    "FetchPolicy",
    "Field",
    "NumberFormat",
    "QuaysideError",
    "Response",
    "SubmissionStore",
    "TableStore",
    "fetch_collections",
    "lookup",
    "validate",
]
