"""Ready-to-run jobs: each takes a session and the folder holding the
Parquet tables and returns its result as a DataFrame.  Jobs that publish
files write them under the session's shared checkpoint folder (or a
folder the caller passes) and return what they wrote."""
