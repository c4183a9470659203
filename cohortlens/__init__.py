"""cohortlens: cohort exploration and classical models on Spark DataFrames.

Every public function takes and returns DataFrames (or small model holders) so
that Catalyst plans the work; only model-sized values reach the Spark driver.
"""

__version__ = "0.1.0"
