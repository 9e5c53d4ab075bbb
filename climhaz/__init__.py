"""climhaz: climate-hazard analytics on Spark DataFrames.

The library profiles and cleans daily weather and hydrology series for many
grid cells and stations, labels flood, heatwave and compound-hazard days,
builds leakage-free model features, trains and evaluates MLlib classifiers on
chronological splits, and turns hourly forecast payloads into risk documents,
as batch jobs or as a Structured Streaming query.

Layout:

* ``sources``   readers and writers for the raw tables and landed files
* ``functions`` column expressions (cleaning, calendar, wind, risk bands)
* ``operators`` DataFrame-in, DataFrame-out building blocks
* ``plans``     end-to-end jobs that read the raw tables from a folder
* ``streaming`` streaming versions of the forecast jobs
"""

__version__ = "0.1.0"
