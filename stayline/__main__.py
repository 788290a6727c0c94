from stayline.cli import main

raise SystemExit(main())
