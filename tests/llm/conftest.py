import os
from pathlib import Path

# Workers import the library too; this holds for sessions started after collection.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])
