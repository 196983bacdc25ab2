"""Business rule tests for every job, using small, hand-checkable inputs. All data is synthetic."""
