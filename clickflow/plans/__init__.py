"""Job definitions, with one package per domain.

Each module exposes up to four kinds of function:

* transformations, which take DataFrames and return a DataFrame;
* streaming jobs ``start_*(run, ...)``, which use the locations configured in a ``StreamRun``;
* batch loads ``load_*(spark, ...)``, which populate persistent tables in a single run;
* queries ``(spark, data_dir)``, which run a job over an archive and return its result.

The CLI discovers the last three by these signatures.
"""
