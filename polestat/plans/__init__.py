"""Jobs: each function takes (spark, base_dir) and returns the DataFrame of one report.

``base_dir`` is a folder holding the compilation's tables as Parquet
(``pole_master.parquet``, ``site_cells.parquet``, ...). Modules group the jobs by
the table they start from; SQL constants beside them state the same result in
plain SQL over those tables (registered as views under their names) and are
used by the tests as an independent statement of what each job returns.
"""
