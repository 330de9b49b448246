import os
from pathlib import Path

# Python workers import the package from the folder that the tests run on.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))
