"""Service points (mpok) and their parcel sightings."""
