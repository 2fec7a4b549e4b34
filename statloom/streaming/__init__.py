"""Streaming jobs that update warehouse tables as Parquet files arrive in a directory.

The jobs use no watermarks, because late-arriving rows must always be included. Results are
independent of arrival order, batch boundaries and restarts.
"""
