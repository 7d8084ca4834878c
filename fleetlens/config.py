"""Model and cleaning parameters, gathered in one frozen object.

The defaults are the values the jobs are specified with; pass a modified copy
(``dataclasses.replace``) to change a threshold for one run.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # City bounding box (degrees, inclusive).
    lat_min: float = -23.5
    lat_max: float = -22.5
    lon_min: float = -43.9
    lon_max: float = -43.0
    # Local time is a fixed offset from UTC, in hours.
    utc_offset_hours: int = -3

    # Cleaning.
    speed_min_kmh: int = 0
    speed_max_kmh: int = 120
    service_hour_min: int = 8
    service_hour_max: int = 23

    # Trips and routes.
    trip_gap_s: int = 300
    min_line_points: int = 500
    route_eps_m: float = 30.0
    route_min_samples: int = 5
    route_min_dense_points: int = 50
    grid_cell_m: float = 150.0
    min_cell_points: int = 2
    min_route_cells: int = 5
    min_route_waypoints: int = 10
    smoothing_window: int = 5

    # Terminals.
    dwell_s: int = 600
    stop_gap_s: int = 300
    stop_eps_m: float = 150.0
    stop_min_samples: int = 5
    min_stop_pings: int = 10
    terminal_min_radius_m: float = 100.0
    terminal_radius_quantile: float = 0.95
    state_geofence_m: float = 30.0

    # Speed profile.
    segment_m: float = 500.0
    obs_dt_min_s: int = 5
    obs_dt_max_s: int = 300
    obs_speed_min_kmh: float = 0.5
    obs_speed_max_kmh: float = 100.0
    speed_geofence_m: float = 30.0
    min_cell_obs: int = 3
    default_speed_kmh: float = 20.0
    low_support_obs: int = 50

    # Traffic factor.
    traffic_window_s: int = 7200
    traffic_min_obs: int = 3
    traffic_min: float = 0.3
    traffic_max: float = 2.0
    near_segments: int = 2
    near_hours: int = 1

    # Prediction.
    lookback_s: int = 4 * 3600
    predict_geofence_m: float = 200.0
    # Decimals to which the offsets of a line's two routes are compared; None: as they are.
    snap_digits: int | None = None
    min_speed_ms: float = 0.5
    horizon_s: int = 2 * 3600
    fallback_lat: float = -22.9
    fallback_lon: float = -43.2
    no_route_delay_s: int = 60
    at_target_m: float = 1.0

    # Sampling cap per line (optional step before model building).
    route_sample_cap: int = 80_000

    @property
    def utc_offset_s(self) -> int:
        return self.utc_offset_hours * 3600


DEFAULT = Params()
