"""tablelens: table profiling, drift detection, guarded question answering and
result-set evaluation as Spark DataFrame operators.

Every operator takes DataFrames (or a session and a table folder) and returns a
lazy DataFrame, so the work runs on the cluster and nothing is gathered on the
Spark driver except small control values such as SQL texts.
"""

__version__ = "0.1.0"
