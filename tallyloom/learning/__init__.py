"""Models trained on the silver transactions. Training and scoring both run on the cluster."""
