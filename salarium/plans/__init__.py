"""Named analyses and jobs.

Each analysis takes the cleaned records (see :func:`clean.clean_salaries`)
and returns a lazy DataFrame; the dashboards' modules group them:

* ``workforce``  - headcounts, top titles and residences, sizes, regions.
* ``salary``     - means, box statistics, histograms and densities.
* ``experience`` - level by title, contract and company size.
* ``remote``     - remote-work shares and trends.
* ``geography``  - countries, regions and flows.
* ``modelling``  - correlations, clustering, forecasts, transition graphs.
* ``quality``    - load checks on the raw records.
* ``ingest``     - the upload-feed parser, quarantine and table loads.
* ``refresh``    - rebuild every dashboard table from one snapshot.
"""
