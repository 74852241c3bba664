import os

# Tests run concurrently, so limit NumPy to one thread to avoid CPU oversubscription.
os.environ.setdefault("OMP_NUM_THREADS", "1")
