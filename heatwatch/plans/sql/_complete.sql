id IS NOT NULL AND temperature IS NOT NULL AND CAST(temperature AS VARCHAR) NOT IN ('nan', '-nan')
AND humidity IS NOT NULL AND CAST(humidity AS VARCHAR) NOT IN ('nan', '-nan')
AND feels_like_temperature IS NOT NULL AND CAST(feels_like_temperature AS VARCHAR) NOT IN ('nan', '-nan')
AND location_name IS NOT NULL AND latitude IS NOT NULL AND CAST(latitude AS VARCHAR) NOT IN ('nan', '-nan')
AND longtitude IS NOT NULL AND CAST(longtitude AS VARCHAR) NOT IN ('nan', '-nan')
AND date_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
AND month_name IS NOT NULL AND day_name IS NOT NULL AND time_id IS NOT NULL
AND hour IS NOT NULL AND minute IS NOT NULL AND warning_level IS NOT NULL
AND warning_text IS NOT NULL
