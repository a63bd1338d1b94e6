"""presswear: maintenance analytics for fleets of rubber injection presses on Spark.

From production bookings, wear surveys and preventive schedules the library cleans and
merges the inputs, builds per-machine features, profiles them, trains and compares
time-to-maintenance models and prescribes when each machine should next have its
cylinder and screw swapped. Every operator is a DataFrame -> DataFrame function, so the
same code serves one plant on a laptop or a large fleet on a cluster.
"""

__version__ = "0.1.0"
